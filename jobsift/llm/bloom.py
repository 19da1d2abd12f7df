"""Keeping the rows whose key may be in a list, by a blocked Bloom filter of native expressions.

Each key of the list sets four bits in one 64-bit block, so a probe is one lookup in a small table that
is sent to every task. The table has ``BLOCKS`` rows at most, which serve ``CAPACITY`` keys with less than
one false hit in a hundred rows. A longer list is joined by key instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.session import stored

BLOCKS = 1 << 19
CAPACITY = 2_000_000


def _block() -> Column:
    return F.pmod("key", F.lit(BLOCKS))


def _bits() -> Column:
    """Four bits chosen by the upper half of ``key``."""
    return F.expr(" | ".join(f"shiftleft(1L, cast(shiftrightunsigned(key, {n}) & 63 as int))" for n in (32, 38, 44, 50)))


def bloom_filter(keys: DataFrame) -> DataFrame:
    """``block, bits`` of the 64-bit hashes in column ``key``."""
    return keys.groupBy(_block().alias("block")).agg(F.bit_or(_bits()).alias("bits"))


def possible_hits(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` may be among ``keys``: all that are, and a few others."""
    keys = stored(keys.select("key"), "keys")
    if keys.count() > CAPACITY:
        return rows.join(keys, "key", "left_semi")
    probed = rows.withColumns({"block": _block(), "own_bits": _bits()})
    return (
        probed.join(F.broadcast(bloom_filter(keys)), "block")
        .where(F.col("bits").bitwiseAND(F.col("own_bits")) == F.col("own_bits"))
        .drop("block", "bits", "own_bits")
    )
