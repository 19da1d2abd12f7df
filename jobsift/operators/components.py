"""Connected components of a graph given as a table of links.

Alternating star contraction: every node hands its larger neighbours (large star), then
its smaller ones (small star), over to the smallest node it knows. The links turn into
stars around the smallest node of each component in a number of rounds that grows with
the logarithm of the longest chain, and no step gathers a node's neighbours in one row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.session import stored


def _star(links: DataFrame, least: DataFrame) -> DataFrame:
    """Links (u, v) handed over to the least node ``m`` known around u."""
    return (
        links.join(least, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .where("u != v")
    )


def _round(links: DataFrame) -> DataFrame:
    """One large star and one small star; links always run from the larger node u to v."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = _star(both.where("v > u"), least).distinct()
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    return _star(large, least).where("u > v").unionByName(
        least.select("u", F.col("m").alias("v"))
    ).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node that some link joins to another node.

    ``links`` has a link in each row, in either direction; repeats and self-links do no
    harm and rows with a NULL end are left out. ``component`` is the least node reachable.
    """
    links = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
    )
    links = stored(links, "links")
    state = _state(links)
    while state[0]:
        links = stored(_round(links), "links")
        before, state = state, _state(links)
        if state == before:
            break
    node = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return node.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
