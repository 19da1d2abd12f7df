"""Document fingerprints: the smallest shingle hashes of a text (a bottom-k sketch).

A sketch holds the ``SKETCH`` smallest distinct hashes of a text's five-word shingles. Two
sketches tell how alike two texts are and how much of one is in the other, one sketch
estimates how many shingles a text has, and merging the sketches of parts gives the
sketch of the whole.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.llm.bloom import possible_hits

SKETCH = 128
SHINGLE_WORDS = 5
HASH_BITS = 48
WHITE = " \t\n\x0b\x0c\r"
# Documents that are sorted together to find each one's successor.
NEIGHBOURS = 64
GROUPED_BUCKETS = 4096


def _smallest(hashes: Column) -> Column:
    return F.slice(F.sort_array(hashes), 1, SKETCH)


def sketch(words: str) -> Column:
    """Sketch of an array column of words; fewer than five words make one shingle."""
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(words) - SHINGLE_WORDS))
    hashes = F.transform(
        starts,
        lambda i: F.shiftrightunsigned(F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))), 64 - HASH_BITS),
    )
    empty = F.array().cast("array<bigint>")
    return F.when(F.size(words) > 0, _smallest(F.array_distinct(hashes))).otherwise(empty)


def words_of(text: str) -> Column:
    """Runs of characters other than white space."""
    trimmed = F.btrim(F.col(text), F.lit(WHITE))
    return F.when(trimmed != "", F.split(trimmed, r"[ \t\n\x0B\f\r]+")).otherwise(F.array().cast("array<string>"))


def merged(a: str, b: str) -> Column:
    """Sketch of two parts together."""
    return _smallest(F.array_union(a, b))


def resemblance(a: str, b: str) -> Column:
    """Estimated share of common shingles among all shingles of two texts; 1 if both have none."""
    both = F.size(F.array_intersect(F.array_intersect(a, b), merged(a, b)))
    return F.when(F.size(merged(a, b)) > 0, both / F.size(merged(a, b))).otherwise(1.0)


def _count(whole: Column) -> Column:
    return F.when(F.size(whole) < SKETCH, F.size(whole).cast("double")).otherwise(
        (SKETCH - 1) * float(1 << HASH_BITS) / F.greatest(F.lit(1), F.element_at(whole, -1))
    )


def shingle_count(a: str) -> Column:
    """Estimated number of distinct shingles; exact below SKETCH."""
    return _count(F.col(a))


def containment(a: str, b: str) -> Column:
    """Estimated share of the first text's shingles that the second one has; 0 if it has none."""
    common = resemblance(a, b) * _count(merged(a, b))
    return F.when(F.size(a) > 0, F.least(F.lit(1.0), common / shingle_count(a))).otherwise(0.0)


def as_text(a: str) -> Column:
    """A sketch as hexadecimal digits, twelve for each hash."""
    return F.array_join(F.transform(F.col(a), lambda h: F.lpad(F.hex(h), HASH_BITS // 4, "0")), "")


def _guests(docs: DataFrame) -> DataFrame:
    """``doc_id, bucket``: the first document of each bucket and the bucket before it.

    The bucket before the first one is the last. Only bucket numbers are sorted, in groups,
    and only the groups' ends are sorted all together.
    """
    firsts = docs.groupBy("bucket").agg(F.min("doc_id").alias("doc_id"))
    firsts = firsts.withColumn("group", F.floor(F.col("bucket") / GROUPED_BUCKETS))
    ends = firsts.groupBy("group").agg(F.max("bucket").alias("end"))
    everything = Window.orderBy("group")
    last = F.last("end").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ends = ends.select("group", F.coalesce(F.lag("end").over(everything), last).alias("end_before"))
    before = F.lag("bucket").over(Window.partitionBy("group").orderBy("bucket"))
    return firsts.withColumn("before", before).join(ends, "group").select(
        "doc_id", F.coalesce("before", "end_before").alias("bucket")
    )


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, bucket, guest`` sorted so that each document's successor is the next row.

    ``docs`` has doc_id and text. Documents are dealt out in buckets of neighbouring ids, and
    the first document of the following bucket stands at the end of each as a guest.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("bucket", F.floor(F.col("doc_id") / NEIGHBOURS))
    firsts = _guests(docs)
    # The filter leaves few texts to shuffle for the exact join.
    keyed = docs.drop("bucket").withColumn("key", F.xxhash64("doc_id"))
    guests = possible_hits(keyed, firsts.select(F.xxhash64("doc_id").alias("key"))).drop("key")
    guests = guests.join(firsts, "doc_id")
    return docs.withColumn("guest", F.lit(0)).unionByName(guests.withColumn("guest", F.lit(1)))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``docs`` (doc_id, text) and of an edited copy of it.

    The edited copy has its last quarter replaced by the beginning of the next document, which
    shows how a fingerprint follows an edit: ``near_edited`` is the likeness to the copy and
    ``near_next`` that to the next document. A NULL text counts as empty; texts without words
    have an empty fingerprint and are like each other only. A single document is its own
    successor. Equal texts have equal fingerprints; other columns are ignored.
    """
    order = Window.partitionBy("bucket").orderBy("guest", "doc_id")
    rows = with_next_text(docs).withColumn("next_text", F.lead("text").over(order))
    rows = rows.withColumn("words", words_of("text")).withColumn("sketch", sketch("words")).drop("words")
    rows = rows.withColumn("next_sketch", F.lead("sketch").over(order)).where("guest = 0")
    size = F.length("text")
    edited = F.concat(
        F.expr("left(text, length(text) - length(text) div 4)"), F.expr("left(next_text, cast(length(text) div 4 as int))")
    )
    rows = rows.select("doc_id", size.cast("bigint").alias("n_chars"), "sketch", "next_sketch", edited.alias("edited"))
    rows = rows.withColumn("words", words_of("edited")).withColumn("edited_sketch", sketch("words"))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text("sketch").alias("fingerprint"),
        as_text("edited_sketch").alias("edited_fingerprint"),
        resemblance("sketch", "edited_sketch").alias("near_edited"),
        resemblance("sketch", "next_sketch").alias("near_next"),
    )
