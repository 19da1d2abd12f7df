"""Selecting files from landing tables (one row per landing of a file).

A landing table mirrors a landing folder over time: a path can land several times, be
copied under another name, or be a hidden/temporary file. These operators turn it into
the set of files a folder reader or a stream would see.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.text import is_hidden


def latest_per_path(df: DataFrame, time_col: str = "modified_at") -> DataFrame:
    """Each path's latest landing (greatest ``time_col``; any one if tied).

    ``row_number() == 1`` lets Spark apply a partial window group limit before the
    shuffle, so repeated landings are cut map-side.
    """
    w = Window.partitionBy("path").orderBy(F.col(time_col).desc())
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def earliest_per_path(df: DataFrame, time_col: str = "modified_at") -> DataFrame:
    """Each path's earliest landing (least ``time_col``; any one if tied)."""
    w = Window.partitionBy("path").orderBy(F.col(time_col).asc())
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def visible_files(df: DataFrame, content_col: str, keep_empty: bool = False) -> DataFrame:
    """Drop hidden names ('_' or '.' first) and, unless ``keep_empty``, empty contents."""
    cond = ~is_hidden("path")
    if not keep_empty:
        cond = cond & (F.length(content_col) > 0)
    return df.where(cond)


def current_files(df: DataFrame, content_col: str, keep_empty: bool = False) -> DataFrame:
    """What a folder holds now: latest version per path, hidden and empty files skipped."""
    return visible_files(latest_per_path(df), content_col, keep_empty)


def first_landed_files(df: DataFrame, content_col: str) -> DataFrame:
    """What a path-tracking ingestion takes: earliest landing per path, then the skips."""
    return visible_files(earliest_per_path(df), content_col)


HEAD = "__head"


def content_head(content_col: str):
    """First character of the content: enough to tell empty files from the rest after
    the text itself has been projected away."""
    return F.substring(content_col, 1, 1).alias(HEAD)
