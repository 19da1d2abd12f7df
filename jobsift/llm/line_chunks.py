"""Removal of passages that repeat across documents, by content-defined chunks of lines.

A line ends at a line break or at the end of a sentence, so that a passage is found again
when its lines are wrapped in another way. White space at the ends of a line doesn't count.

A rolling hash over the hashes of two neighbouring lines gives each line end one bit. A chunk runs
from the last end with the same bit to this one, over ``MOST_LINES`` lines at most. Inside a repeated
passage the same chunks come out again, wherever in a document it stands, and three line ends are
enough to hold a whole chunk. A repeated chunk is then extended backwards as far as the lines are those before
its first occurrence, so that a passage goes from its first line to its last.

Runs of two lines or more are removed, single lines stay. Hashes only find repeats: all lines are also
compared byte by byte, and a line stays if its hash stands for different texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.bloom import possible_hits
from jobsift.session import stored

# Shorter passages stay: short phrases repeat by chance.
LEAST_CHARS = 40
MOST_LINES = 4
# A passage may begin so many lines before its first whole chunk.
BEFORE = 3
# White space after a line belongs to it, so all lines but the first start with another character.
LINE = r"(?!\z)\s*+[^\n.!?]*+(?:[.!?](?! )[^\n.!?]*+)*+(?:[.!?] |\n|\z)\s*+"
SPACE = " \t\n\x0b\f\r"


def _lines() -> Column:
    """The lines of a text, which join up to it."""
    return F.regexp_extract_all("text", F.lit(LINE), F.lit(0))


def _hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line, F.lit(SPACE)))


def _chunks(hashes: DataFrame) -> DataFrame:
    """``doc_id, last, size, key, before_1, ...``: the chunk that ends with each line, lines counted from 0.

    ``hashes`` has the line hashes of each document. ``before_n`` is a short hash of the n-th line before a chunk.
    """
    # Shifted copies of the array put a line's predecessors beside it without a sort.
    nothing = F.lit(None).cast("bigint")
    near = [F.concat(F.array(*[nothing] * k), "hashes").alias(f"h{k}") for k in range(MOST_LINES + BEFORE)]
    place = F.sequence(F.lit(0), F.size("hashes") - 1).alias("last")
    # An inner inline would first work out the array once more, to see if it is empty.
    rows = hashes.select("doc_id", F.inline_outer(F.arrays_zip(place, *near))).where("last is not null and h0 is not null")

    def bit(k: int) -> Column:
        rolling = F.col(f"h{k}").bitwiseXOR(F.shiftright(F.coalesce(f"h{k + 1}", F.lit(0)), 1))
        return rolling.bitwiseAND(F.lit(1))

    size = F.lit(MOST_LINES)
    for k in reversed(range(1, MOST_LINES)):
        size = F.when(bit(k) == bit(0), k).otherwise(size)
    rows = rows.withColumn("size", F.least(size, F.col("last") + 1))
    key = F.xxhash64("h0", *[F.when(F.col("size") > k, F.col(f"h{k}")) for k in range(1, MOST_LINES)])
    before = [F.shiftright(F.get(F.array(*[f"h{k + n}" for k in range(MOST_LINES)]), F.col("size") - 1), 32) for n in range(1, BEFORE + 1)]
    return rows.select("doc_id", "last", "size", key.alias("key"), *[b.cast("int").alias(f"before_{n}") for n, b in enumerate(before, 1)])


def _ambiguous_lines(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """``doc_id, doubtful``: the lines whose hash stands for different texts, by comparing all texts."""
    texts = docs.select(F.explode_outer(_lines()).alias("line")).select(F.trim("line", F.lit(SPACE)).alias("line")).distinct()
    shared = texts.groupBy(F.xxhash64("line").alias("hash")).agg(F.count("*").alias("texts")).where("texts > 1").select("hash")
    # Two of a billion lines share a hash by chance once in forty tables, so few rows are left here.
    rows = hashes.select("doc_id", F.posexplode_outer("hashes").alias("place", "hash")).join(stored(shared, "shared_hashes"), "hash")
    return rows.groupBy("doc_id").agg(F.collect_set("place").alias("doubtful"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, places``: the lines of each document that are in a repeated chunk, from 0 in order."""
    hashes = docs.select("doc_id", F.transform(_lines(), _hash).alias("hashes"))
    hashes = stored(hashes, "line_hashes")
    # Made twice from the hashes, because a table of all chunks takes more than twice their space.
    chunks = _chunks(hashes)
    shared = chunks.groupBy("key").agg(F.count("*").alias("times")).where("times > 1")
    found = stored(possible_hits(chunks, shared), "repeated_chunks")
    origin = F.min(F.struct("doc_id", "last", *[f"before_{n}" for n in range(1, BEFORE + 1)])).alias("origin")
    # Stored, so that the join reads both sides from a plain shuffle, of which Spark can split a frequent key.
    later = found.join(stored(found.groupBy("key").agg(origin), "first_chunks"), "key")
    first = F.col("last") - F.col("size") + 1
    # A chunk that overlaps its own first occurrence is still a part of that.
    later = later.where(~F.col("doc_id").eqNullSafe(F.col("origin.doc_id")) | (first > F.col("origin.last")))
    more = F.lit(0)
    for n in reversed(range(1, BEFORE + 1)):
        more = F.when(F.col(f"before_{n}") == F.col(f"origin.before_{n}"), more + 1).otherwise(0)
    places = F.flatten(F.collect_set(F.sequence(first - more, "last")))
    repeats = later.groupBy("doc_id").agg(F.array_sort(F.array_distinct(places)).alias("places"))
    sure = F.array_except("places", F.coalesce("doubtful", F.array().cast("array<int>")))
    return repeats.join(_ambiguous_lines(docs, hashes), "doc_id", "left").select("doc_id", sure.alias("places"))


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any others) with shorter texts, and ``removed``, the lines taken out.

    The first occurrence of a passage, by doc_id and place, stays where it is. Texts
    without repeats, empty ones and NULL come back as they are. A text of repeats only becomes
    empty. Rows that repeat a doc_id are treated as one document and lose the same places.
    A column that is named ``removed`` already is replaced.
    """
    kept = [c for c in docs.columns if c != "removed"]
    # The other columns travel in one, so that none of them clashes with those made here.
    others = F.struct("doc_id", *[c for c in kept if c not in ("doc_id", "text")]).alias("row")
    rows = docs.select("doc_id", "text", others).join(repeated_lines(docs.select("doc_id", "text")), "doc_id", "left")
    rows = rows.select("row", "text", "places", F.when(F.col("places").isNotNull(), _lines()).alias("lines"))
    # Runs of neighbouring places, by the first place and the one after the last.
    begins = F.filter("places", lambda p, i: (i == 0) | (F.get("places", i - 1) != p - 1))
    ends = F.filter("places", lambda p, i: F.coalesce(F.get("places", i + 1) != p + 1, F.lit(True)))
    runs = F.zip_with(begins, ends, lambda a, b: F.struct(a.alias("a"), (b + 1).alias("b")))
    text = lambda run: F.array_join(F.slice("lines", run["a"] + 1, run["b"] - run["a"]), "")
    long = F.filter(runs, lambda run: (run["b"] - run["a"] > 1) & (F.length(text(run)) >= LEAST_CHARS))
    rows = rows.select("row", "text", "lines", long.alias("runs"))
    # What stays lies between the runs.
    stays = F.zip_with(
        F.concat(F.array(F.lit(0)), F.col("runs.b")), F.concat(F.col("runs.a"), F.array(F.size("lines"))), lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    )
    shorter = F.when(F.size("runs") > 0, F.array_join(F.transform(stays, text), "")).otherwise(F.col("text"))
    removed = F.aggregate("runs", F.lit(0), lambda n, run: n + run["b"] - run["a"])
    return rows.select(*[shorter.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in kept], F.coalesce(removed, F.lit(0)).alias("removed"))
