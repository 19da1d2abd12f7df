"""What changed when a file landed again: its postings compared field by field, version by version."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.text import is_hidden
from jobsift.operators import extract, records
from jobsift.operators.landing import content_digest
from jobsift.schema import POSTING_COLUMNS, POSTING_SCHEMA


def _edited(landings: DataFrame, content_col: str) -> DataFrame:
    """Landings of the paths that landed with different contents, as ``path, modified_at, content``."""
    digests = landings.select("path", content_digest(content_col).alias("digest"))
    edited = digests.groupBy("path").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a != b")
    # Few files are edited, so only their texts move on; Spark filters the scan by them where that pays.
    found = landings.where(~is_hidden("path")).join(edited.select("path"), "path", "left_semi")
    return found.select("path", "modified_at", F.col(content_col).alias("content"))


def file_versions(landings: DataFrame, content_col: str) -> DataFrame:
    """``path, version, modified_at, replaced_at, content`` for each version of the edited files.

    Landings are in order of time, then of content; one with the content of the landing before
    is no new version. ``replaced_at`` is when the next version landed, NULL for the last.
    """
    order = Window.partitionBy("path").orderBy("modified_at", "content")
    new = _edited(landings, content_col).withColumn("before", F.lag("content").over(order))
    new = new.where(~F.col("content").eqNullSafe(F.col("before"))).drop("before")
    return new.select(
        "path",
        F.row_number().over(order).alias("version"),
        "modified_at",
        F.lead("modified_at").over(order).alias("replaced_at"),
        "content",
    )


def _as_text(name: str) -> Column:
    """A posting field as it is shown: salaries with two decimals, dates as yyyy-MM-dd."""
    if POSTING_SCHEMA[name].dataType.typeName() == "double":
        return F.when(F.col(name).isNotNull(), F.format_string("%.2f", name))
    return F.col(name).cast("string")


def posting_changes(bulletins: DataFrame, record_landings: DataFrame) -> DataFrame:
    """``path, modified_at, posting_number, field, old_value, new_value`` for each changed posting field.

    A path's versions are compared with the one before, posting by posting in file order. A posting that
    one of them lacks counts as all NULL there. ``modified_at`` is the newer version's.
    """
    keep = ("path", "version", "modified_at", "replaced_at")
    texts = file_versions(bulletins, "value")
    # A row for each version keeps the versions apart that have no posting.
    text = extract.structure_bulletins(texts.where("content != ''"), text_col="content", keep=keep)
    text = text.withColumn("posting_number", F.lit(1))
    json = records.parse_record_bodies(file_versions(record_landings, "body"), "content", keep=keep, number="posting_number")
    postings = text.unionByName(json.select(*keep, *POSTING_COLUMNS, "posting_number"))
    fields = F.array(*[F.struct(F.lit(c).alias("field"), _as_text(c).alias("value")) for c in POSTING_COLUMNS])
    values = postings.select("path", "version", "modified_at", "replaced_at", "posting_number", F.inline(fields))
    values = values.where("value is not null")
    # Every value counts as new in its own version and as old in the next one.
    sides = F.array(
        F.struct("version", F.col("modified_at").alias("at"), F.col("value").alias("new"), F.lit(None).cast("string").alias("old")),
        F.struct((F.col("version") + 1).alias("version"), F.col("replaced_at").alias("at"), F.lit(None).cast("string").alias("new"), F.col("value").alias("old")),
    )
    met = (
        values.select("path", "posting_number", "field", F.inline(sides))
        .where("at is not null and version > 1")
        .groupBy("path", "version", "at", "posting_number", "field")
        .agg(F.max("old").alias("old_value"), F.max("new").alias("new_value"))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )
    return met.select("path", F.col("at").alias("modified_at"), "posting_number", "field", "old_value", "new_value")
