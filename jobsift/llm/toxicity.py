"""Toxicity by a weighted finite-state grammar over clauses.

Words fall into a few symbols: insult, threat, target, negation, reporting verb, and the
ends of clauses and sentences. Small transducers rewrite the symbols of a text in turn. The
first reads each text from its end and marks what is aimed at somebody named later in the
clause. The others mark what a negation rules out, what is only reported, and what is aimed at
somebody named before; they are composed into a single table before any text is read. Each
kind of match that comes out of it has a weight, and the weighted matches of a text, not
its single words, make the score.

Insults are learned from labelled texts, in whatever language they are written; the other
symbols are short word lists. The weights are fitted on the same labelled sample, around a
prior that counts threats as toxic where the sample has none to learn from.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.shingles import ShingleHasher, byte_values, row_windows, text_bytes
from jobsift.llm.training import fit_logistic, label_shares, logistic, sample_by_label
from jobsift.session import ship_by_value

ship_by_value(__name__)

SAMPLE_DOCUMENTS = 4000
# A learned insult is at least 8 times as frequent in toxic texts, and the log-likelihood
# ratio against chance is at least 30, which chance reaches for 1 word in 20 million.
LEAST_ODDS = 8
LEAST_EVIDENCE = 30

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, CLAUSE, SENTENCE = range(8)
WORD_LISTS = {
    THREAT: "kill hurt destroy punch strangle stab shoot umbringen töten tuer matar",
    TARGET: "you your yours he she him her they them people du dich ihr toi vous tú usted",
    NEGATION: "not never no without nobody isn't aren't don't nicht kein nie jamais pas nunca",
    REPORT: "said says wrote writes claimed reported quoted called sagte schrieb dit dijo",
}
# What the last transducer gives out for an insult or a threat, besides the plain symbol.
NEGATED, REPORTED, AIMED = 8, 9, 10
MATCHES = [INSULT, THREAT, NEGATED, REPORTED, AIMED]
# Weights that the fit starts from and that stay for matches the labelled texts don't have. A
# text of which 1 in 100 is toxic gets to 4 in 100 by one threat, and to 4 in 10 if it is aimed.
PRIOR = {THREAT: 2.0, AIMED: 6.0}
LETTERS = byte_values(bytes(b for b in range(128) if not chr(b).isalpha() and chr(b) != "'"))

Transducer = dict[tuple[int, int], tuple[int, int]]


def marker(opens: int, closes: set[int], marks: set[int], mark: int) -> Transducer:
    """Between the symbol ``opens`` and one of ``closes``, symbols in ``marks`` become ``mark``."""
    table = {}
    for symbol in range(AIMED + 1):
        table[0, symbol] = (int(symbol == opens), symbol)
        table[1, symbol] = (int(symbol not in closes), mark if symbol in marks else symbol)
    return table


def compose(first: Transducer, then: Transducer) -> Transducer:
    """One transducer that does what two do in turn."""
    states = 1 + max(s for s, _ in first)
    table = {}
    for (a, symbol), (a_next, between) in first.items():
        for b in {s for s, _ in then}:
            b_next, out = then[b, between]
            table[b * states + a, symbol] = (b_next * states + a_next, out)
    return table


AIM = marker(TARGET, {CLAUSE, SENTENCE}, {INSULT, THREAT}, AIMED)
GRAMMAR = compose(
    compose(
        marker(NEGATION, {CLAUSE, SENTENCE}, {INSULT, THREAT, AIMED}, NEGATED),
        marker(REPORT, {SENTENCE}, {INSULT, THREAT, AIMED}, REPORTED),
    ),
    AIM,
)


def rewrite(symbols: list[int], table: Transducer) -> list[int]:
    """What a transducer gives out for ``symbols``."""
    state, given = 0, []
    for symbol in symbols:
        state, out = table[state, symbol]
        given.append(out)
    return given


def matches(symbols: list[int]) -> list[int]:
    """How often each of MATCHES comes out of the grammar."""
    given = rewrite(rewrite(symbols[::-1], AIM)[::-1], GRAMMAR)
    return [given.count(kind) for kind in MATCHES]


@dataclass
class ToxicityModel:
    """Hashes and symbols of the known words, and the weight of each kind of match."""

    words: np.ndarray
    symbols: np.ndarray
    weights: np.ndarray

    def count_matches(self, column: pa.Array) -> np.ndarray:
        """Matches by kind for each text of a lower-case string column."""
        hasher = ShingleHasher(LETTERS)
        data, offsets = text_bytes(column)
        counts = np.zeros((len(column), len(MATCHES)))
        flags = np.zeros(1 << 16, bool)
        flags[self.words >> np.uint64(48)] = True
        ends = np.zeros(256, np.int8)
        ends[list(b",;:()")] = CLAUSE
        ends[list(b".!?\n")] = SENTENCE
        for first, last in row_windows(offsets):
            own = offsets[first : last + 1] - offsets[first]
            text = data[offsets[first] : offsets[last]]
            hashes, at, begin = hasher.words(text, own)
            near = np.flatnonzero(flags[hashes >> np.uint64(48)])
            place = np.minimum(np.searchsorted(self.words, hashes[near]), len(self.words) - 1)
            near, place = near[self.words[place] == hashes[near]], place[self.words[place] == hashes[near]]
            found = self.symbols[place]
            # Only texts with an insult or a threat can match.
            row = np.searchsorted(at, near, "right") - 1
            for r in np.unique(row[(found == INSULT) | (found == THREAT)]):
                mine = row == r
                stops = ends[text[own[r] : own[r + 1]]]
                stop_at = np.flatnonzero(stops)
                where = np.concatenate([begin[near[mine]] - own[r], stop_at])
                symbols = np.concatenate([found[mine], stops[stop_at]])
                counts[first + r] = matches(symbols[np.argsort(where)].tolist())
        return counts


def _insults(sample: DataFrame) -> list[str]:
    """Words that are clearly more frequent in the toxic texts of the sample."""
    words = sample.select(
        "label", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}']+"), F.lit(0)))).alias("word")
    )
    texts = sample.agg(F.sum("label"), F.count("*")).first()
    expected = (F.col("toxic") + F.col("clean")) * F.lit((texts[0] or 0) / max(1, texts[1]))
    rest = F.col("toxic") + F.col("clean") - expected
    evidence = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / expected)
        + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / rest)).otherwise(0)
    )
    rows = (
        words.groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .where(F.col("toxic") * rest >= LEAST_ODDS * expected * F.col("clean"))
        .where("toxic > 0")
        .where(evidence >= LEAST_EVIDENCE)
        .select("word")
    )
    return sorted(r["word"] for r in rows.collect())


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_DOCUMENTS) -> ToxicityModel | None:
    """Model from at most ``per_label`` documents for each value of ``label`` (1 toxic, 0 not).

    ``docs`` has doc_id and text, ``labels`` doc_id and label. Without texts of both labels
    there is no model.
    """
    labels = labels.where("label in (0, 1)")
    sample = sample_by_label(docs, labels, per_label)
    lexicon = {w: symbol for symbol, words in WORD_LISTS.items() for w in words.split()}
    shares = label_shares(labels)
    if len(shares) < 2:
        return None
    lexicon |= dict.fromkeys(_insults(sample), INSULT)
    column = pa.array(list(lexicon))
    hashes, _, _ = ShingleHasher(LETTERS).words(*text_bytes(column))
    order = np.argsort(hashes)
    model = ToxicityModel(hashes[order], np.array(list(lexicon.values()))[order], np.zeros(len(MATCHES) + 1))
    counted = sample.select("label", F.lower("text").alias("text")).mapInArrow(
        _counter(model), "label int, counts array<double>"
    )
    rows = counted.groupBy("label", "counts").count().collect()
    y = np.array([r["label"] for r in rows])
    times = np.array([r["count"] for r in rows])
    share = {k: shares[k] / max(1, times[y == k].sum()) for k in (0, 1)}
    weight = np.where(y == 1, share[1], share[0]) * times * times.sum()
    model.weights = fit_logistic(np.log1p([r["counts"] for r in rows]), y, weight, prior=[PRIOR.get(kind, 0.0) for kind in MATCHES])
    return model


def _counter(model: ToxicityModel):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array(list(model.count_matches(batch.column(1))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int32()), counts], ["label", "counts"])

    return count


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (doc_id, text): the chance of being toxic.

    NULL and empty texts have no matches and get the low score of all such texts; without a
    model every score is 0. Equal texts get equal scores; other columns are ignored.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = logistic(np.log1p(model.count_matches(batch.column(1))), model.weights)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "score"])

    return docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(score, "doc_id bigint, score double")
