"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts up to three bytes long is counted on a sample.
A context predicts the bytes seen after it and leaves an escape probability for all
others, which the next shorter context predicts. The counts are frozen before scoring, so
the code length of a byte depends only on the three bytes before it, and the code length
of a text is a sum of table entries. The language with the shortest code wins.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from jobsift.llm.shingles import row_windows, text_bytes, tidy
from jobsift.llm.training import sample_by_label
from jobsift.session import ship_by_value

ship_by_value(__name__)

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 1500
# A context of three bytes needs so many occurrences to stay in the tree.
LEAST_SEEN = 16
START = "\n\n\n"


def _prepared(text: str = "text"):
    """Lower-case text after a fixed start; NULL where the text has no letter."""
    return F.when(F.col(text).rlike(r"\p{L}"), F.concat(F.lit(START), F.lower(text)))


@tidy
def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        names = np.array(batch.column(0).to_pylist(), object)
        for name in set(names):
            grams = [
                np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data[offsets[i] : offsets[i + 1]], 4))
                .view(">u4")
                .ravel()
                for i in np.flatnonzero(names == name)
            ]
            gram, count = np.unique(np.concatenate(grams).astype(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(gram)), pa.array(gram), pa.array(count.astype(np.int64))],
                ["label", "gram", "count"],
            )


class ContextTrees:
    """Code lengths in bits for every context of the trees, next byte and language."""

    def __init__(self, languages: list[str], label: np.ndarray, gram: np.ndarray, count: np.ndarray):
        self.languages = languages
        parts = np.stack([(gram >> s) & 255 for s in (24, 16, 8, 0)])
        # Bytes that the sample lacks share class 0.
        used = np.unique(parts)
        self.classes = np.zeros(256, np.int32)
        self.classes[used] = np.arange(1, len(used) + 1)
        n = self.width = len(used) + 1
        a, b, c, d = self.classes[parts].astype(np.int64)
        pair = np.full((len(languages), n * n, n), np.log2(256), np.float32)
        deep = []
        for i in range(len(languages)):
            own = label == i
            tally = lambda key, size: np.bincount(key[own], count[own], size * n).reshape(size, n)
            order0 = self._code(tally(d, 1), np.full((1, n), np.log2(256)))
            order1 = self._code(tally(c * n + d, n), order0)
            pair[i] = self._code(tally((b * n + c) * n + d, n * n), np.tile(order1, (n, 1)))
            deep.append((own, (a * n + b) * n + c))
        # Only contexts that some language has seen often get rows of their own.
        kept = [np.flatnonzero(np.bincount(key[own], count[own], n**3) >= LEAST_SEEN) for own, key in deep]
        kept = np.unique(np.concatenate(kept))
        self.state = np.tile(np.arange(n * n, dtype=np.int32), n)
        self.state[kept] = n * n + np.arange(len(kept), dtype=np.int32)
        self.bits = np.empty((n * n + len(kept), n, len(languages)), np.float32)
        for i, (own, key) in enumerate(deep):
            place = np.searchsorted(kept, key)
            inside = own & (place < len(kept)) & (kept[np.minimum(place, len(kept) - 1)] == key)
            seen = np.bincount(place[inside] * n + d[inside], count[inside], len(kept) * n).reshape(-1, n)
            self.bits[: n * n, :, i] = pair[i]
            self.bits[n * n :, :, i] = self._code(seen, pair[i][kept % (n * n)])
        self.bits = self.bits.reshape(-1, len(languages))

    @staticmethod
    def _code(seen: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Bits for each next byte: its own share, or an escape and the shorter context's bits."""
        total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            own = np.log2(total + kinds) - np.log2(seen)
            escape = np.where(total > 0, np.log2(total + kinds) - np.log2(kinds), 0)
        return np.where(seen > 0, own, escape + shorter).astype(np.float32)

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of each text in each language; texts begin with the fixed start."""
        symbols = self.classes[data]
        state = self.state[(symbols[:-3] * self.width + symbols[1:-2]) * self.width + symbols[2:-1]]
        bits = self.bits[state * self.width + symbols[3:]]
        return np.add.reduceat(bits, offsets, axis=0, dtype=np.float64)


def learn_languages(docs: DataFrame, per_language: int = SAMPLE_DOCUMENTS) -> ContextTrees | None:
    """Context trees of every value of ``lang``, from at most ``per_language`` texts each."""
    sample = sample_by_label(docs, docs.select("doc_id", F.col("lang").alias("label")), per_language)
    grams = (
        sample.select("label", _prepared().alias("text"))
        .where("text is not null")
        .mapInArrow(_count_grams, "label string, gram bigint, count bigint")
        .groupBy("label", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    if not len(grams):
        return None
    label = grams["label"].to_numpy()
    languages, label = np.unique(label.astype(str), return_inverse=True)
    return ContextTrees(languages.tolist(), label, grams["gram"].to_numpy(), grams["count"].to_numpy())


def identify_languages(docs: DataFrame, trees: ContextTrees | None, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (doc_id, text).

    ``score`` is the posterior probability of the language, all being equally likely before.
    A text that is NULL or has no letter is ``und`` with score 0, and so is every text if
    there was nothing to learn from. Equal texts get equal results. Columns named in ``keep``
    are carried along; if one is named like a result, the result takes its place.
    """
    keep = [name for name in keep if name not in ("doc_id", "lang_pred", "score")]
    if trees is None:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), *keep)
    schema = StructType(
        [
            docs.schema["doc_id"],
            StructField("lang_pred", StringType()),
            StructField("score", DoubleType()),
            *(docs.schema[name] for name in keep),
        ]
    )
    # Plain values, so that the executors can read them without this package.
    shared = docs.sparkSession.sparkContext.broadcast(vars(trees))

    @tidy
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ContextTrees.__new__(ContextTrees)
        vars(known).update(shared.value)
        for batch in batches:
            best, score = np.full(len(batch), -1), np.zeros(len(batch))
            data, offsets = text_bytes(batch.column(1))
            for first, last in row_windows(offsets):
                own = offsets[first : last + 1]
                filled = np.flatnonzero(np.diff(own))
                if len(filled):
                    bits = known.code_lengths(data[own[0] : own[-1]], own[filled] - own[0])
                    best[first + filled] = bits.argmin(axis=1)
                    score[first + filled] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
            names = pa.array([*known.languages, UNDETERMINED]).take(pa.array(best % (len(known.languages) + 1)))
            columns = [batch.column(0), names, pa.array(score), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select("doc_id", _prepared().alias("__text"), *keep).mapInArrow(identify, schema)
