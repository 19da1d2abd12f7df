"""Posting table kept current per path: a re-landed file replaces its earlier postings.

Landings of both feeds arrive as one stream. Each micro-batch keeps the latest landing
per path, structures it, and appends its postings together with one version marker
row per landed path, all under the batch id (a committed batch is not written again).
Readers resolve each path to its latest version (greatest landing time, then batch)
and see exactly that version's rows, so a path's old rows disappear in the same commit
that adds its new ones; an empty new version leaves the path with no rows.
``compact`` writes the current view to another folder.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.functions.text import is_hidden
from jobsift.operators import extract, records
from jobsift.schema import POSTING_COLUMNS, POSTING_SCHEMA
from jobsift.sinks.parquet import BATCH_COL, append_postings, read_batches, replace_postings

MARKER = "version_marker"
VERSION = "version_at"


def landing_union(bulletins: DataFrame, record_landings: DataFrame) -> DataFrame:
    """Both landing streams as (path, modified_at, kind, content)."""
    text = bulletins.select("path", "modified_at", F.lit("text").alias("kind"), F.col("value").alias("content"))
    json = record_landings.select(
        "path", "modified_at", F.lit("json").alias("kind"), F.col("body").alias("content")
    )
    return text.unionByName(json)


def version_rows(batch: DataFrame) -> DataFrame:
    """Marker and posting rows of the latest landing per path in ``batch``."""
    w = Window.partitionBy("path").orderBy(F.col("modified_at").desc())
    latest = (
        batch.where(~is_hidden("path"))
        .withColumn("__rn", F.row_number().over(w))
        .where("__rn = 1")
        .drop("__rn")
    )
    text = latest.where((F.col("kind") == "text") & (F.length("content") > 0))
    text_rows = extract.structure_bulletins(text, text_col="content", keep=("path", "modified_at"))
    json = latest.where(F.col("kind") == "json")
    json_rows = extract.conform_records(
        records.parse_record_bodies(json, body_col="content", keep=("path", "modified_at")),
        keep=("path", "modified_at"),
    )
    postings = text_rows.unionByName(json_rows).withColumn(MARKER, F.lit(False))
    markers = latest.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in POSTING_SCHEMA.fields],
        "path",
        "modified_at",
        F.lit(True).alias(MARKER),
    )
    return postings.unionByName(markers).withColumnRenamed("modified_at", VERSION)


def upsert_writer(table: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer merging each micro-batch into ``table`` by path."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_postings(version_rows(batch), table, batch_id)

    return write


def current_postings(spark: SparkSession, table: str) -> DataFrame:
    """The table's current view: each path's latest version, 13 posting columns plus path."""
    rows = read_batches(spark, table)
    latest = (
        rows.where(F.col(MARKER))
        .groupBy("path")
        .agg(F.max(F.struct(VERSION, BATCH_COL)).alias("v"))
        .select("path", F.col(f"v.{VERSION}").alias(VERSION), F.col(f"v.{BATCH_COL}").alias(BATCH_COL))
    )
    live = rows.where(~F.col(MARKER)).join(latest, ["path", VERSION, BATCH_COL], "left_semi")
    return live.select(*POSTING_COLUMNS, "path")


def compact(spark: SparkSession, table: str, output: str) -> None:
    """Make the current view of ``table`` the content of ``output``, as plain postings."""
    replace_postings(current_postings(spark, table), output)
