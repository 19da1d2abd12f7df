"""Ranked search of documents for many items at once, with a term-partitioned index.

One scan of the documents gives the postings of all terms that items have, in blocks of
documents. The terms are dealt to owners with about as many postings each, rare terms first. For each
block a bundle of all items visits one owner after the other: a cogroup brings it together with the
owner's postings, whose contributions are added to the scores that it carries. A bundle carries only
documents that can still be among an item's best; the last owner leaves a block's best ones, of
which the best of all blocks are selected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.llm.shingles import ALPHANUMERIC, ShingleHasher, row_windows, text_bytes
from jobsift.session import ship_by_value, stored

ship_by_value(__name__)

OWNERS = 3
# Items of a bundle; more are searched in several runs.
BUNDLE = 512
# A term's weight is multiplied by a share of this that grows with its occurrences in a document.
SCALE = 1_000_000


def _hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each window of rows: its first row, its terms' hashes, and where each row's begin."""
    hasher = ShingleHasher(ALPHANUMERIC)
    data, offsets = text_bytes(column)
    for first, last in row_windows(offsets):
        own = offsets[first : last + 1]
        hashes, at, _ = hasher.words(data[own[0] : own[-1]], own - own[0])
        yield first, hashes, at


def _lists(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(begins, len(values)).astype(np.int32)), pa.array(values))


POSTINGS = "block long, term int, docs array<int>, times array<int>, ids array<long>"


def _index(known: np.ndarray):
    """Postings of the sorted hashes ``known``; a row without a term has a block's documents and their sizes."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(batches, first_block):
            sizes, keys = np.zeros(len(batch), np.int32), [np.empty(0, np.int64)]
            for first, hashes, at in _hashes(batch.column(1)):
                counts = np.diff(at)
                sizes[first : first + len(counts)] = counts
                term = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[term] == hashes
                keys.append(term[hit] * len(batch) + first + np.repeat(np.arange(len(counts)), counts)[hit])
            key, times = np.unique(np.concatenate(keys), return_counts=True)
            term, doc = key // max(1, len(batch)), (key % max(1, len(batch))).astype(np.int32)
            terms, begins = np.unique(term, return_index=True)
            nothing = pa.nulls(len(terms), pa.list_(pa.int64()))
            columns = [pa.array(terms.astype(np.int32)), _lists(doc, begins), _lists(times.astype(np.int32), begins), nothing]
            all_docs = [pa.nulls(1, pa.int32()), pa.nulls(1, pa.list_(pa.int32())), _lists(sizes, [0]), _lists(batch.column(0).to_numpy(zero_copy_only=False), [0])]
            for part in (columns, all_docs):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part[0]), block)), *part], ["block", "term", "docs", "times", "ids"])

    return index


@dataclass
class Owner:
    """What an owner knows of its terms, the items, and what later owners can add."""

    weights: dict[int, int]
    items: dict[int, np.ndarray]
    n_items: int
    later: np.ndarray
    documents: int
    all_terms: int
    top: int

    def scores(self, bundle: pa.Table, postings: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items, places of documents and scores that go on, after this owner's contributions."""
        sizes = bundle["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        total = np.zeros((self.n_items, len(sizes)), np.int64)
        total[tuple(bundle[c].combine_chunks().flatten().to_numpy() for c in ("items", "docs"))] = bundle["scores"].combine_chunks().flatten()
        slowness = 20 * (50 + 50 * sizes * self.documents // max(1, self.all_terms))
        docs, times = (postings[c].combine_chunks() for c in ("docs", "times"))
        ends = np.append(0, np.cumsum(docs.value_lengths().to_numpy(zero_copy_only=False)))
        docs, times = docs.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        for term, a, b in zip(postings["term"].to_pylist(), ends[:-1], ends[1:]):
            own, tf = docs[a:b], 1000 * times[a:b]
            total[np.ix_(self.items[term], own)] += self.weights[term] * (SCALE * tf // (tf + slowness[own]))
        # Documents that the best ones of this block outdo, whatever is still to come, are left.
        least = np.ones(self.n_items, np.int64)
        if len(sizes) > self.top:
            least = np.maximum(1, np.partition(total, -self.top, axis=1)[:, -self.top])
        item, doc = np.nonzero((total > 0) & (total + self.later[:, None] >= least[:, None]))
        return item, doc, total[item, doc]


BUNDLES = "block long, times array<int>, ids array<long>, items array<int>, docs array<int>, scores array<long>"


def _visit(owner: Owner):
    def visit(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        item, doc, score = owner.scores(bundle, postings)
        new = {"items": _lists(item.astype(np.int32), [0]), "docs": _lists(doc.astype(np.int32), [0]), "scores": _lists(score, [0])}
        return pa.table({c: new.get(c, bundle[c]) for c in bundle.column_names})

    return visit


def _last_visit(owner: Owner):
    def visit(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        item, doc, score = owner.scores(bundle, postings)
        ids = bundle["ids"].combine_chunks().flatten()
        return pa.table({"item": item.astype(np.int32), "doc_id": ids.take(pa.array(doc)), "score": score})

    return visit


def _search(docs: DataFrame, items: pa.Table, top: int) -> DataFrame:
    """``item_id, doc_id, score`` of each item's best documents and some others."""
    spark = docs.sparkSession
    ids, of_row = np.unique(items["item_id"].to_numpy(), return_inverse=True)
    pairs = [np.empty((0, 2), np.uint64)]
    for first, hashes, at in _hashes(items["text"].combine_chunks()):
        row = np.repeat(np.arange(first, first + len(at) - 1), np.diff(at))
        pairs.append(np.stack([hashes, of_row[row].astype(np.uint64)], axis=1))
    pairs = np.unique(np.concatenate(pairs), axis=0)
    known, term = np.unique(pairs[:, 0], return_inverse=True)
    if not len(known):
        return spark.createDataFrame([], "item_id long, doc_id long, score long")
    items_of = np.split(pairs[:, 1].astype(np.int64), np.flatnonzero(np.diff(term)) + 1)

    index = stored(docs.select("doc_id", "text").mapInArrow(_index(known), POSTINGS), "postings")
    all_docs, postings = index.where("term is null"), index.where("term is not null")
    counts = all_docs.select(F.explode("times").alias("n")).where("n > 0").agg(F.count("*"), F.sum("n")).first()
    documents, all_terms = counts[0], counts[1] or 0
    found = {r["term"]: r["df"] for r in postings.groupBy("term").agg(F.sum(F.size("docs")).alias("df")).collect()}
    weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for t, df in found.items()}

    rarest = sorted(found, key=lambda t: (found[t], t))
    load = np.cumsum([found[t] for t in rarest])
    part = [int(OWNERS * (n - 1) // load[-1]) for n in load]
    owners = []
    later = np.zeros(len(ids), np.int64)
    for k in reversed(range(OWNERS)):
        own = [t for t, p in zip(rarest, part) if p == k]
        owners.append(Owner({t: weights[t] for t in own}, {t: items_of[t] for t in own}, len(ids), later.copy(), documents, all_terms, top))
        for t in own:
            later[items_of[t]] += SCALE * weights[t]
    owners.reverse()

    nothing = [F.array().cast(f"array<{kind}>").alias(name) for name, kind in (("items", "int"), ("docs", "int"), ("scores", "long"))]
    bundles = all_docs.select("block", "times", "ids", *nothing)
    of_owner = spark.createDataFrame(list(zip(rarest, part)), "term int, owner int")
    postings = postings.join(F.broadcast(of_owner), "term")
    for k, owner in enumerate(owners):
        # Both sides come from one table, so this one needs columns of its own.
        own = postings.where(F.col("owner") == k).select(*(F.col(c).alias(c) for c in ("block", "term", "docs", "times")))
        met = bundles.groupBy("block").cogroup(own.groupBy("block"))
        if k < OWNERS - 1:
            bundles = met.applyInArrow(_visit(owner), BUNDLES)
        else:
            best = met.applyInArrow(_last_visit(owner), "item int, doc_id long, score long")
    names = spark.createDataFrame([(i, int(x)) for i, x in enumerate(ids)], "item int, item_id long")
    return best.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``top`` best documents for each item, best first.

    ``docs`` has doc_id and text, ``items`` item_id and text. Terms are runs of letters, digits and
    characters beyond ASCII, with A-Z in lower case. A term counts for more the fewer documents
    have it, the more often it stands in a document, and the shorter that is. Only documents
    with a score above 0 are ranked, equal ones by ascending doc_id. NULL and empty texts have no terms.
    Rows that repeat a doc_id are ranked one by one; an item_id that repeats is one item with all its
    terms, and one that is NULL is left out. Other columns are ignored.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null")
    runs = -(-items.count() // BUNDLE)
    best = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for run in range(runs):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(runs)) == run).toArrow()
        best = best.unionByName(_search(docs, part, top))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")
