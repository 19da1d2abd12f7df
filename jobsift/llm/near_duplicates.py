"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

1. Every text gets its shingle set's size, digest and MinHash signature in one scan.
   Texts with equal sets form one class from here on, so copies are never paired.
2. Every signature value is a token. Two signatures that agree in ``LEAST_MATCHES``
   coordinates share a token among the ``PREFIX`` rarest of each (prefix merging), so only
   those are posted; tokens of a single class are skipped.
3. Under each posted token, classes are first compared with one hub, the class whose values
   most others share, then with another one. What this joins gets one label, and only classes
   with different labels are compared with each other afterwards, so a large group of near copies
   costs a few comparisons per member.
4. The join itself compares the sets' sizes and counts collisions over ``SKETCHED`` coordinates, of which it has four
   bits each, and pairs with enough of them are confirmed on their full shingle sets.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.bloom import possible_hits
from jobsift.llm.shingles import SPACED, ShingleHasher, shingle_rows, tidy
from jobsift.operators.components import connected_components
from jobsift.session import ship_by_value, stored

ship_by_value(__name__)

COORDINATES = 32
# At a similarity of 0.75 fewer than 15 of 32 coordinates agree in 1 of 4,000 pairs.
LEAST_MATCHES = 15
PREFIX = COORDINATES - LEAST_MATCHES + 1
HUB_TURNS = 2
SKETCHED = 256
# At a similarity of 0.75 the four bits of 196 agree on average, with a deviation of 7.
LEAST_SKETCHED = 171
SKETCHED_BITS = 4
# Each number holds one bit of 64 coordinates: first the lowest bits of all coordinates, then the next.
PACKS = [f"pack_{i}" for i in range(SKETCHED_BITS * SKETCHED // 64)]
FACTORS, SHIFTS = np.random.default_rng(3).integers(1, 1 << 31, (2, SKETCHED), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


@tidy
def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = ShingleHasher(SPACED)
    for batch in batches:
        sizes, digests, signatures = [], [], [np.empty((0, SKETCHED), np.uint32)]
        for _, hashes, at in shingle_rows(batch.column(1), hasher):
            filled = np.flatnonzero(np.diff(at))
            least = np.zeros((len(at) - 1, SKETCHED), np.uint32)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            for k in range(SKETCHED if len(filled) else 0):
                least[filled, k] = np.minimum.reduceat(short * FACTORS[k] + SHIFTS[k], at[filled])
            signatures.append(least)
            for a, b in zip(at[:-1], at[1:]):
                distinct = np.unique(hashes[a:b])
                sizes.append(len(distinct))
                digests.append(hashlib.blake2b(distinct.tobytes(), digest_size=16).digest() if b > a else None)
        signature = np.concatenate(signatures)
        low = signature.astype(np.uint8)
        packs = np.hstack([np.packbits(low & (1 << bit), axis=1).view(np.int64) for bit in range(SKETCHED_BITS)])
        values = pa.array(signature[:, :COORDINATES].ravel().view(np.int32))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * COORDINATES, values),
                *(pa.array(np.ascontiguousarray(p)) for p in packs.T),
            ],
            ["doc_id", "n_shingles", "set_id", "signature", *PACKS],
        )


@tidy
def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = ShingleHasher(SPACED)
    for batch in batches:
        for first, hashes, at in shingle_rows(batch.column(1), hasher):
            sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(at[:-1], at[1:])]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            shingles = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), shingles], ["node", "shingles"])


def _collisions(one: str, two: str) -> Column:
    """How many sketched coordinates agree in two rows' packs.

    Joins evaluate this for every pair, in a method that Spark generates. It has to stay short,
    because the JVM doesn't compile methods of more than 8,000 bytes.
    """
    total = F.lit(SKETCHED)
    for i in range(SKETCHED // 64):
        differ = [F.col(one + name).bitwiseXOR(F.col(two + name)) for name in PACKS[i :: SKETCHED // 64]]
        total -= F.bit_count(reduce(Column.bitwiseOR, differ))
    return total


def _postings(classes: DataFrame) -> DataFrame:
    """``token, node, tokens, shared, n_shingles`` and PACKS: the rarest shared signature values of each class of equal sets."""
    tokens = classes.select("node", F.posexplode("signature").alias("at", "value")).select(
        "node", F.xxhash64("at", "value").alias("token")
    )
    shared = tokens.groupBy("token").agg(F.count("*").alias("classes")).where("classes > 1")
    rarest = F.slice(F.sort_array("tokens"), 1, F.greatest(F.lit(0), F.size("tokens") + PREFIX - COORDINATES))
    return (
        tokens.join(shared, "token")
        .groupBy("node")
        .agg(F.collect_list(F.struct("classes", "token")).alias("tokens"))
        .join(classes.select("node", "n_shingles", *PACKS), "node")
        .withColumn("shared", F.aggregate("tokens", F.lit(0).cast("bigint"), lambda n, t: n + t.getField("classes")))
        .withColumn("tokens", rarest.getField("token"))
        .select("node", "shared", "n_shingles", *PACKS, "tokens", F.explode("tokens").alias("token"))
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("shingles").alias(f"set_{end}")), end)
    both = F.size(F.array_intersect("set_a", "set_b")).alias("both")
    return (
        pairs.select("a", "b", both, (F.size("set_a") + F.size("set_b")).alias("sizes"))
        .where(100 * F.col("both") >= percent * (F.col("sizes") - F.col("both")))
        .select("a", "b")
    )


def _labels(links: DataFrame, steps: int = 3) -> DataFrame:
    """``node, label``: the least node that ``steps`` links lead to, so equal labels mean one component."""
    ends = [F.struct(F.col(x).alias("node"), F.col(y).alias("other")) for x in "ab" for y in "ab"]
    near = links.select(F.inline(F.array(*ends))).distinct()
    labels = near.groupBy("node").agg(F.min("other").alias("label"))
    for _ in range(steps - 1):
        known = labels.withColumnRenamed("node", "other")
        labels = near.join(known, "other").groupBy("node").agg(F.min("label").alias("label"))
    return labels


def _links(docs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all classes which are alike, directly or by a chain."""
    postings = stored(_postings(classes), "postings")
    # The filter saves a shuffle of all texts; the few sets that it lets through in vain are not used.
    suspects = postings.select(F.xxhash64("node").alias("key")).distinct()
    texts = possible_hits(docs.withColumn("key", F.xxhash64("doc_id")), suspects).select("doc_id", "text")
    sets = stored(texts.mapInArrow(_sets, "node bigint, shingles array<bigint>"), "sets")
    sizes = F.col("one.n_shingles"), F.col("two.n_shingles")
    alike = (
        (F.col("one.label") != F.col("two.label"))
        & (100 * F.least(*sizes) >= percent * F.greatest(*sizes))
        & (_collisions("one.", "two.") >= LEAST_SKETCHED)
    )
    # A pair comes out under the least of the tokens that it shares.
    once = F.array_min(F.array_intersect("one.tokens", "two.tokens")) == F.col("token")
    labelled = postings.withColumn("label", F.col("node"))
    links = None
    for turn in range(HUB_TURNS + 1):
        first = F.xxhash64("node", F.lit(turn)) if turn else -F.col("shared")
        fields = [F.col(c) for c in ("node", "label", "n_shingles", *PACKS)]
        hubs = labelled.groupBy("token").agg(F.min(F.struct(first, *fields)).alias("hub"))
        if turn < HUB_TURNS:
            pairs = labelled.alias("one").join(hubs.select("token", "hub.*").alias("two"), "token").where(alike)
        else:
            apart = labelled.join(hubs.select("token", F.col("hub.label").alias("joined")), "token").where("label != joined")
            pairs = apart.alias("one").join(labelled.alias("two"), "token").where(alike & once)
        ends = F.col("one.node"), F.col("two.node")
        pairs = pairs.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct()
        new = stored(_confirmed(pairs, sets, percent), "links")
        links = new if links is None else links.unionByName(new)
        if turn < HUB_TURNS:
            labels = stored(_labels(links), "labels")
            labelled = postings.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    return links


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (doc_id, text).

    Documents are linked where their shingle sets' similarity is at least ``percent`` / 100;
    ``component_id`` is the least doc_id that links lead to and ``kept`` marks that document.
    Texts that are NULL, empty or white space have no shingles and no links. Equal texts are
    always in one group; rows that repeat a doc_id each give a row. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(
        docs.mapInArrow(
            _signed,
            "doc_id bigint, n_shingles bigint, set_id binary, signature array<int>, "
            + ", ".join(f"{name} bigint" for name in PACKS),
        ),
        "signatures",
    )
    nodes = signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("node"))
    nodes = stored(nodes, "classes")
    classes = (
        signed.join(nodes, "set_id").where("doc_id = node").select("node", "n_shingles", "signature", *PACKS).dropDuplicates(["node"])
    )
    classes = stored(classes, "class_signatures")
    component = connected_components(_links(docs, classes, percent))
    groups = nodes.join(component, "node", "left").select("set_id", F.coalesce("component", "node").alias("group"))
    return signed.join(groups, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("group", "doc_id").alias("component_id"),
        (F.coalesce("group", "doc_id") == F.col("doc_id")).alias("kept"),
    )
