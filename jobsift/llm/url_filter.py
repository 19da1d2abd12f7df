"""Allow and block rules for URLs: a blocked Bloom filter, then an exact join.

A rule lists a host and the beginning of a path as one canonical URL, such as
``example.org/news/``. Every URL is turned into the canonical URLs that could list it: its
host and each parent domain, with the beginnings of its path that have a listed length.
The Bloom filter passes the few that may be listed, and an exact join drops false hits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.bloom import possible_hits

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = "(?s)://([^/?#]*)([^?#]*)"


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains where the
    URL's path starts with the rule's; the longest rule wins and ``rule`` shows it. A URL that
    no rule fits gets NULL and the verdict ``otherwise``. A URL that is NULL or has no ``://``
    has an empty host and path. Repeated rules count once (of contrary ones the later verdict
    in the alphabet holds), rules with a NULL never fit, and other columns are ignored.
    """
    listed = (
        rules.where("host is not null and path is not null")
        .groupBy(F.concat("host", "path").alias("rule"), F.length("path").alias("path_length"), "host")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("key", F.xxhash64("rule"))
    )
    lengths = sorted(r[0] for r in listed.select("path_length").distinct().collect())
    url = F.coalesce("url", F.lit(""))
    pages = pages.select(
        "page_id",
        F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(url, ADDRESS, 2).alias("path"),
    )
    addresses = pages.select("host", "path").where("host != ''").distinct()
    labels = F.split("host", r"\.")
    domains = addresses.select(
        "host", "path", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("domain")
    )
    fitting = F.filter(F.array(*(F.lit(n) for n in lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = domains.select("host", "path", "domain", F.explode(fitting).alias("path_length")).select(
        "host", "path", F.expr("concat(domain, substring(path, 1, path_length))").alias("rule")
    )
    hits = possible_hits(keys.withColumn("key", F.xxhash64("rule")), listed).drop("key")
    best = (
        hits.join(listed.select("rule", "verdict"), "rule")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best"))
    )
    return pages.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
