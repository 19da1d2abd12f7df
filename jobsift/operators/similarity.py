"""Near-duplicate documents: word 5-shingles, MinHash LSH candidates, exact Jaccard check.

Plan:
1. Shingle each text in the JVM (words are runs of Unicode letters or digits, lower-cased)
   and hash each 5-word shingle to 64 bits.
2. Texts with identical shingle sets collapse to one representative, so a large group
   of copies does not flood the candidate join.
3. MinHash signatures (numpy, vectorised per Arrow batch) are cut into ``bands`` bands
   of ``rows`` values; representatives sharing a band value become candidate pairs.
4. Each candidate's Jaccard similarity is computed exactly from the shingle sets and
   filtered at ``threshold``; pairs are expanded back to the member files.
With 20 bands of 5 rows a pair at J = 0.8 is a candidate with probability 0.9996.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.session import ensure_checkpoint_dir, ship_by_value

ship_by_value(__name__)

SHINGLE_WORDS = 5
BANDS = 20
ROWS = 5


def word_hashes(text_col: str = "value"):
    """64-bit hashes of the text's words: runs of Unicode letters or digits, lower-cased."""
    return F.transform(
        F.regexp_extract_all(F.col(text_col), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)),
        lambda w: F.xxhash64(F.lower(w)),
    )


def shingle_hashes(words_col: str = "wh", k: int = SHINGLE_WORDS):
    """Sorted distinct hashes of the k-word shingles of an array column of word hashes.

    ``words_col`` must be a column (not an expression) so the lambda reads it once.
    """
    words = F.col(words_col)
    n = F.size(words) - (k - 1)
    starts = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    return F.array_sort(
        F.array_distinct(
            F.transform(
                starts, lambda i: F.xxhash64(*[F.element_at(words, i + j) for j in range(k)])
            )
        )
    )


def _permutations(count: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 2**63 - 1, size=count, dtype=np.int64).astype(np.uint64) | np.uint64(1)
    b = rng.integers(0, 2**63 - 1, size=count, dtype=np.int64).astype(np.uint64)
    return a.reshape(-1, 1), b.reshape(-1, 1)


def minhash_udf(count: int):
    a, b = _permutations(count)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def minhash(hashes: pd.Series) -> pd.Series:
        out = []
        with np.errstate(over="ignore"):
            for h in hashes:
                if len(h) == 0:
                    out.append(np.zeros(0, dtype=np.int64))
                    continue
                x = np.asarray(h, dtype=np.int64).astype(np.uint64).reshape(1, -1)
                # Multiply-shift hashing mod 2^64; the top 32 bits are the permuted value.
                v = ((a * x + b) >> np.uint64(32)).min(axis=1)
                out.append(v.astype(np.int64))
        return pd.Series(out)

    return minhash


def near_duplicate_pairs(
    files: DataFrame,
    threshold: float = 0.8,
    text_col: str = "value",
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Pairs (path_a < path_b) whose shingle-set Jaccard similarity is at least ``threshold``."""
    worded = files.select("path", word_hashes(text_col).alias("wh"))
    return similar_sets(worded.select("path", shingle_hashes("wh").alias("sh")), threshold, bands, rows)


def section_shingles(records: DataFrame, sections: Sequence[str]) -> DataFrame:
    """``path, sh``: shingle hashes of all ``sections`` of all records of a file; none crosses sections."""
    texts = records.select("path", F.explode(F.array(*sections)).alias("text"))
    worded = texts.select("path", word_hashes("text").alias("wh"))
    shingled = worded.select("path", shingle_hashes("wh").alias("sh")).groupBy("path").agg(F.collect_set("sh").alias("sh"))
    return shingled.select("path", F.array_sort(F.array_distinct(F.flatten("sh"))).alias("sh"))


def similar_sets(shingled: DataFrame, threshold: float = 0.8, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Pairs of ``path`` whose sets ``sh`` (sorted hashes) have at least ``threshold`` similarity."""
    ensure_checkpoint_dir(shingled.sparkSession)
    # Three branches below reuse the shingle sets: compute them once and cut the lineage.
    # Texts under 5 words are dropped only after this point: a filter on ``sh`` placed
    # earlier would be pushed into the projection and repeat the word hashing per shingle.
    shingled = shingled.withColumn("set_id", F.xxhash64("sh")).checkpoint()
    shingled = shingled.where(F.size("sh") > 0)
    members = shingled.select("path", "set_id")
    reps = shingled.groupBy("set_id").agg(F.first("sh").alias("sh"))

    signed = reps.select("set_id", "sh", minhash_udf(bands * rows)("sh").alias("sig"))
    band_keys = signed.select(
        "set_id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda j: F.xxhash64(F.slice("sig", j * rows + 1, rows)),
            )
        ).alias("band", "bkey"),
    )
    left = band_keys.select(F.col("set_id").alias("sa"), "band", "bkey")
    right = band_keys.select(F.col("set_id").alias("sb"), "band", "bkey")
    # Spark takes exploded rows and arrays for smaller than they are, and would send band keys and sets to
    # all executors by way of its driver. Merge joins keep them on the executors.
    candidates = (
        left.join(right.hint("merge"), ["band", "bkey"]).where(F.col("sa") < F.col("sb")).select("sa", "sb").distinct()
    )
    sets = reps.select("set_id", "sh").hint("merge")
    scored = (
        candidates.join(sets.withColumnRenamed("set_id", "sa").withColumnRenamed("sh", "sha"), "sa")
        .join(sets.withColumnRenamed("set_id", "sb").withColumnRenamed("sh", "shb"), "sb")
        .select(
            "sa",
            "sb",
            (
                F.size(F.array_intersect("sha", "shb"))
                / F.size(F.array_union("sha", "shb"))
            ).alias("similarity"),
        )
        .where(F.col("similarity") >= threshold)
    )
    ma = members.withColumnRenamed("set_id", "sa").withColumnRenamed("path", "pa")
    mb = members.withColumnRenamed("set_id", "sb").withColumnRenamed("path", "pb")
    across = scored.join(ma, "sa").join(mb, "sb").select("pa", "pb", "similarity")
    # Files with the same shingle set are pairs at similarity 1.
    within = (
        members.withColumnRenamed("path", "pa")
        .join(members.withColumnRenamed("path", "pb"), "set_id")
        .where(F.col("pa") < F.col("pb"))
        .select("pa", "pb", F.lit(1.0).alias("similarity"))
    )
    pairs = across.unionByName(within)
    return pairs.select(
        F.least("pa", "pb").alias("path_a"), F.greatest("pa", "pb").alias("path_b"), "similarity"
    )
