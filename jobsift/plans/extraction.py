"""Field-extraction jobs over the landing tables.

Each job takes ``(spark, tables_dir)``, reads every row of ``bulletin_files`` (repeats,
hidden names and empty bodies included) and returns one row per input row with
``path`` and ``modified_at`` carried. The extraction itself is one narrow projection;
a scan with fewer splits than cores is first round-robined across them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions import fields
from jobsift.functions.text import flatten
from jobsift.operators import extract, records
from jobsift.schema import POSTING_COLUMNS
from jobsift.sources.tables import read_table

KEEP = ("path", "modified_at")


def _bulletins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bulletin_files")


def _one_field(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return extract.extract_fields(_bulletins(spark, tables_dir), [name], keep=KEEP)


def flatten_newlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bulletin on one line: every LF and every CR becomes one space."""
    df = _bulletins(spark, tables_dir)
    return extract.flatten_newlines(df).select("path", "modified_at", "value")


def extract_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_field(spark, tables_dir, "file_name")


def extract_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.position_variants(_bulletins(spark, tables_dir))


def extract_class_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_field(spark, tables_dir, "classcode")


def extract_start_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_field(spark, tables_dir, "start_date")


def extract_end_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_field(spark, tables_dir, "end_date")


def extract_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_field(spark, tables_dir, "salary")


def extract_requirements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_field(spark, tables_dir, "req")


def extract_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_field(spark, tables_dir, "notes")


def extract_duties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_field(spark, tables_dir, "duties")


def extract_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_field(spark, tables_dir, "selection")


def extract_experience_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_field(spark, tables_dir, "experience_length")


def extract_education_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_field(spark, tables_dir, "education_length")


def extract_application_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_field(spark, tables_dir, "application_location")


# Output order of the all-fields run of extract_fields.
ALL_FIELDS = (
    "position",
    "file_name",
    "start_date",
    "end_date",
    "salary",
    "classcode",
    "req",
    "notes",
    "duties",
    "selection",
    "experience_length",
    "education_length",
    "application_location",
)


def extract_fields(
    spark: SparkSession, tables_dir: str, names: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """A chosen set of extractors in one pass (all 13 by default)."""
    return extract.extract_fields(_bulletins(spark, tables_dir), names, keep=KEEP)


def structure_bulletins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bulletin row to a typed posting (13 columns) with path and modified_at."""
    return extract.structure_bulletins(_bulletins(spark, tables_dir), keep=KEEP)


def conform_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record_files row parsed and brought to the 13 posting columns plus path."""
    parsed = records.parse_record_bodies(read_table(spark, tables_dir, "record_files"))
    return extract.conform_records(parsed)


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text postings of every bulletin row plus JSON postings of every record row."""
    text = extract.structure_bulletins(_bulletins(spark, tables_dir), keep=("path",))
    return extract.union_feeds(text, conform_records(spark, tables_dir)).select(
        *POSTING_COLUMNS, "path"
    )


# ---------------------------------------------------------------------------
# Tolerant rules
# ---------------------------------------------------------------------------


def _tolerant(spark: SparkSession, tables_dir: str, **cols) -> DataFrame:
    df = _bulletins(spark, tables_dir).withColumn("__flat", flatten("value"))
    return df.select(*KEEP, *[c.alias(n) for n, c in cols.items()])


def extract_deadline_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tolerant(spark, tables_dir, deadline=fields.deadline_date("__flat"))


def extract_salary_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    low, high = fields.salary_tolerant("__flat")
    return _tolerant(spark, tables_dir, salary_low=low, salary_high=high)


def extract_open_date_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tolerant(spark, tables_dir, open_date=fields.open_date_tolerant("__flat"))


def extract_duties_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _bulletins(spark, tables_dir).select(*KEEP, fields.stripped_lines("value").alias("__lines"))
    return df.select(*KEEP, fields.duties_from_lines("__lines").alias("duties"))


def extract_selection_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tolerant(spark, tables_dir, selection=fields.selection_words("__flat"))


def normalize_experience_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct experience wordings of the archive with their row counts and whole years."""
    df = read_table(spark, tables_dir, "posting_archive").where(
        F.col("experience_length").isNotNull()
    )
    counts = df.groupBy("experience_length").agg(F.count(F.lit(1)).alias("postings"))
    return counts.select(
        "experience_length", "postings", fields.experience_years("experience_length").alias("years")
    )
