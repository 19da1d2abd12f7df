"""Text quality by compression with dictionaries of good and of bad text.

Two zstandard dictionaries are built from labelled texts. A text is compressed piece by
piece with each of them; text that resembles the good samples gets shorter with the good
dictionary. The difference of the two sizes over their sum, and how far the text shrinks at
all (endless repetition shrinks to almost nothing), are turned into a probability by a
logistic curve that is fitted on labelled texts which the dictionaries have not seen.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.training import fit_logistic, label_shares, label_weights, logistic, sample_by_label
from jobsift.session import ship_by_value

ship_by_value(__name__)

SAMPLE_DOCUMENTS = 2000
# Pieces of one text that are used for training, at most; those of a longer text are spread over all of it.
SAMPLE_PIECES = 16
DICTIONARY_BYTES = 1 << 16
PIECE = 1 << 10
LEVEL = 1


@dataclass
class QualityModel:
    """Dictionaries by label and the weights of the logistic curve."""

    dictionaries: list[bytes]
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for data in self.dictionaries:
            shared = zstandard.ZstdCompressionDict(data)
            shared.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False, write_dict_id=False))
        return made


def pieces(text: bytes) -> list[bytes]:
    return [text[i : i + PIECE] for i in range(0, len(text), PIECE)]


def measures(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> tuple[float, float]:
    """What the curve weighs; (0, 0) for an empty text.

    First (bad size - good size) / both sizes in percent, over 0 if the good dictionary serves
    better; then the logarithm of the mean compressed size over the text's size.
    """
    if not text:
        return 0.0, 0.0
    bad, good = (sum(len(c.compress(p)) for p in pieces(text)) for c in compressors)
    return 100 * (bad - good) / (bad + good), np.log((bad + good) / 2 / len(text))


def learn_quality(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_DOCUMENTS) -> QualityModel | None:
    """Model from at most ``per_label`` documents for each value of ``label`` (0 bad, 1 good).

    ``docs`` has doc_id and text, ``labels`` doc_id and label. Without texts of both labels
    there is no model.
    """
    labels = labels.where("label in (0, 1)")
    data, size = F.encode("text", "utf-8"), F.octet_length("text")
    gap = (size - PIECE) / (SAMPLE_PIECES - 1)
    spread = F.concat(*[F.substring(data, (gap * i).cast("int") + 1, F.lit(PIECE)) for i in range(SAMPLE_PIECES)])
    whole = size <= SAMPLE_PIECES * PIECE
    sample = sample_by_label(docs, labels, per_label).select(
        "label", F.when(whole, data).otherwise(spread).alias("text"), F.xxhash64("doc_id").alias("draw")
    )
    rows = sorted(sample.where("length(text) > 0").collect(), key=lambda r: (r["draw"], bytes(r["text"])))
    y = np.array([r["label"] for r in rows])
    if len(set(y)) < 2 or min(np.bincount(y)) < 8:
        return None
    texts = [bytes(r["text"]) for r in rows]
    # Every fourth text is left for the logistic curve.
    later = np.arange(len(texts)) % 4 == 0
    dictionaries = []
    for label in (0, 1):
        parts = [p for t, k, held in zip(texts, y, later) if k == label and not held for p in pieces(t)]
        dictionaries.append(_dictionary(parts))
    model = QualityModel(dictionaries, np.zeros(3))
    compressors = model.compressors()
    x = np.array([measures(t, compressors) for t, held in zip(texts, later) if held])
    model.weights = fit_logistic(x, y[later], label_weights(y[later], label_shares(labels)))
    return model


def _dictionary(parts: list[bytes]) -> bytes:
    """A trained dictionary; a few short samples are joined as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(parts)[-DICTIONARY_BYTES:]


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (doc_id, text): the chance of label 1.

    NULL and empty texts get the score of a text that neither dictionary serves better and
    that does not shrink. Without a model every score is 0.5. Equal texts get equal scores; other columns are ignored.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            x = [measures(t or b"", compressors) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            found = logistic(np.array(x).reshape(-1, 2), model.weights)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")
