"""The master table of job openings, and its comparison with an archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.schema import POSTING_COLUMNS

SALARIES = ["salary_start", "salary_end"]


def merge_announcements(postings: DataFrame) -> DataFrame:
    """One row per job opening: 13 posting columns and ``announcements``, the rows behind it.

    ``postings`` has the posting columns, ``path`` and ``modified_at``. Rows with the same class
    code and opening date announce one opening. Each column has the newest value that is known
    (the greatest modified_at, then path); both salaries come from the newest row that has either.
    A row without a class code or an opening date stays as it is.
    """
    matched = F.col("classcode").isNotNull() & F.col("start_date").isNotNull()
    newest = F.struct("modified_at", "path")

    def latest(value: Column | str, known: Column) -> Column:
        return F.max_by(value, F.when(known, newest))

    keys = ["classcode", "start_date"]
    single = [latest(c, F.col(c).isNotNull()).alias(c) for c in POSTING_COLUMNS if c not in [*keys, *SALARIES]]
    pay = latest(F.struct(*SALARIES), F.col("salary_start").isNotNull() | F.col("salary_end").isNotNull())
    merged = postings.where(matched).groupBy(*keys).agg(*single, pay.alias("pay"), F.count("*").alias("announcements"))
    merged = merged.select("*", "pay.*").select(*POSTING_COLUMNS, "announcements")
    alone = postings.where(~matched).select(*POSTING_COLUMNS, F.lit(1).cast("long").alias("announcements"))
    return merged.unionByName(alone)


def count_differences(expected: DataFrame, archived: DataFrame) -> DataFrame:
    """Postings whose number of rows differs: 13 posting columns, ``expected`` and ``archived``.

    Postings are the same if all columns are equal, NULL to NULL. Both tables are counted in one
    aggregate, so repeated rows are added up before anything is shuffled.
    """

    def counted(rows: DataFrame, own: str) -> DataFrame:
        flags = [F.lit(int(name == own)).alias(name) for name in ("expected", "archived")]
        return rows.select(*POSTING_COLUMNS, *flags)

    both = counted(expected, "expected").unionByName(counted(archived, "archived"))
    counts = both.groupBy(*POSTING_COLUMNS).agg(F.sum("expected").alias("expected"), F.sum("archived").alias("archived"))
    return counts.where("expected != archived")
