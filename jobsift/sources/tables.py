"""Reading the project's Parquet tables from a folder of tables (``<dir>/<name>.parquet``)."""

from pyspark.sql import DataFrame, SparkSession

from jobsift.schema import BULLETIN_LANDING_SCHEMA, RECORD_LANDING_SCHEMA

LANDING_SCHEMAS = {
    "bulletin_files": BULLETIN_LANDING_SCHEMA,
    "record_files": RECORD_LANDING_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_landings(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A landing table as a stream: every Parquet file appended to it is a new batch."""
    reader = spark.readStream.schema(LANDING_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern the path may be a single file as well as a folder of part files.
    return reader.parquet(f"{tables_dir.rstrip('/')}/{{{name}.parquet}}")
