"""Benchmark items inside training documents, found by MinHash containment search.

A short item and a long document have a tiny similarity even if the item is copied whole.
So items are partitioned by the size of their shingle set, and for each partition the
documents are cut into overlapping windows of at most four times an item's size. A
window that holds three quarters of an item then has a similarity of 0.17 or more, and
at least one of 48 MinHash coordinates agrees in all but 1 of 10,000 cases. Items of fewer
than four shingles are found by these shingles themselves. Every candidate is confirmed on the full shingle sets of the item and of the document.

The documents are read once for each block of items and never shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.shingles import ALPHANUMERIC, ShingleHasher, shingle_rows, tidy
from jobsift.session import ship_by_value

ship_by_value(__name__)

COORDINATES = 48
SMALLEST = 8
# Items with fewer shingles are too small for windows.
FEW = 4
# Characters of items that are sent to the executors at a time.
BLOCK_CHARS = 4_000_000
FACTORS, SHIFTS = np.random.default_rng(17).integers(1, 1 << 31, (2, COORDINATES), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


class ItemIndex:
    """MinHash values of a block of items, by size partition and coordinate."""

    def __init__(self, items: pa.Table):
        self.ids, self.sets = [], []
        hasher = ShingleHasher(ALPHANUMERIC)
        for first, hashes, at in shingle_rows(items["text"].combine_chunks(), hasher):
            for row, (a, b) in enumerate(zip(at[:-1], at[1:]), first):
                if b > a:
                    self.ids.append(items["item_id"][row].as_py())
                    self.sets.append(np.unique(hashes[a:b]))
        few = [(h, i) for i, s in enumerate(self.sets) if len(s) < FEW for h in s]
        self.few = np.array([h for h, _ in sorted(few)], np.uint64)
        self.few_items = [i for _, i in sorted(few)]
        sizes = np.array([max(SMALLEST, len(s)) for s in self.sets])
        level = np.ceil(np.log2(sizes / SMALLEST)).astype(int) if self.sets else np.empty(0, int)
        self.levels = {}
        for n in np.unique(level):
            members = np.flatnonzero(level == n)
            values = np.array([_least(self.sets[i]) for i in members])
            order = np.argsort(values, axis=0)
            flags = np.zeros((COORDINATES, 1 << 16), bool)
            for k in range(COORDINATES):
                flags[k, values[:, k] >> np.uint32(16)] = True
            self.levels[int(n)] = members[order], np.take_along_axis(values, order, 0), flags

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(first shingle, last shingle, item) of the windows that may hold an item."""
        top = max(self.levels)
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        short = np.pad(short, (0, -len(short) % (SMALLEST << top)), mode="edge")
        left, right = (np.searchsorted(self.few, hashes, side) for side in ("left", "right"))
        found = {(int(w), int(w) + 1, i) for w in np.flatnonzero(right > left) for i in self.few_items[left[w] : right[w]]}
        for k in range(COORDINATES):
            least = (short * FACTORS[k] + SHIFTS[k]).reshape(-1, SMALLEST).min(axis=1)
            for n in range(top + 1):
                if n:
                    least = np.minimum(least[::2], least[1::2])
                if n in self.levels:
                    window = np.minimum(least, np.append(least[1:], least[-1]))
                    members, values, flags = self.levels[n]
                    hits = np.flatnonzero(flags[k][window >> np.uint32(16)])
                    left = np.searchsorted(values[:, k], window[hits], "left")
                    right = np.searchsorted(values[:, k], window[hits], "right")
                    size = SMALLEST << n
                    for w, a, b in zip(hits[right > left], left[right > left], right[right > left]):
                        found.update((int(w) * size, (int(w) + 2) * size, int(i)) for i in members[a:b, k])
        return iter(found)


def _least(shingles: np.ndarray) -> np.ndarray:
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    return (short[:, None] * FACTORS + SHIFTS).min(axis=0)


def _searcher(index: ItemIndex, percent: int):
    @tidy
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(ALPHANUMERIC)
        for batch in batches:
            rows, items, shares = [], [], []
            for first, hashes, at in shingle_rows(batch.column(1), hasher):
                pairs = set()
                for begin, end, item in index.candidates(hashes) if len(hashes) else ():
                    near = range(np.searchsorted(at, begin, "right") - 1, np.searchsorted(at, min(end, len(hashes)), "left"))
                    pairs.update((row, item) for row in near)
                for row, item in sorted(pairs):
                    wanted = index.sets[item]
                    shared = np.isin(wanted, hashes[at[row] : at[row + 1]]).sum()
                    if 100 * shared >= percent * len(wanted):
                        rows.append(first + row)
                        items.append(index.ids[item])
                        shares.append(shared / len(wanted))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()), pa.array(shares, pa.float64())],
                ["doc_id", "item_id", "containment"],
            )

    return search


def benchmark_matches(docs: DataFrame, items: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, item_id, containment`` for each document that holds a benchmark item.

    ``docs`` has doc_id and text, ``items`` item_id and text. A document holds an item if at
    least ``percent`` / 100 of the item's shingles are among its own; ``containment`` is that
    share. Words are letters and digits in any case, so changed punctuation and line breaks
    do no harm. NULL, empty and wordless texts hold nothing and are held by nothing; an item
    of fewer than five words is held only by documents of just these words. A repeated item
    counts once, with its best match. Other columns are ignored.
    """
    items = items.select("item_id", F.lower("text").alias("text")).where("text is not null and item_id is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(chars / BLOCK_CHARS)
    schema = "doc_id bigint, item_id bigint, containment double"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        index = ItemIndex(part)
        if index.levels:
            lower = docs.select("doc_id", F.lower("text").alias("text"))
            found = found.unionByName(lower.mapInArrow(_searcher(index, percent), schema))
    return found.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def without_benchmark(docs: DataFrame, items: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    return docs.join(benchmark_matches(docs, items, percent).select("doc_id").distinct(), "doc_id", "left_anti")
