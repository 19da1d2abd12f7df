"""Session helpers: shared work folders, intermediate tables and recommended settings."""

import sys
import tempfile
import uuid
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs assume; they are set by whoever builds the session.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A local session may leave the setting out: a private folder is then created and
    registered, so that later calls and ``DataFrame.checkpoint`` use the same one. On a
    cluster the executors would not see such a folder, so a missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="jobsift-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh path below the checkpoint root for one run of job ``name``; writers create it."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point it at the shared checkpoint root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def stored(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder and read back.

    Later steps start from the table, so a lost executor costs only the tasks it ran, and
    each reader takes just the columns it needs. Nobody reads the shuffle files of the write
    again, so Spark removes them at its end; they would stay until the driver collects garbage.
    """
    spark = df.sparkSession
    path = f"{work_folder(spark, name)}/table"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def ensure_grouped_lookups(spark: SparkSession) -> None:
    """Let streams over landing folders look up their many small files in few tasks.

    Spark looks up a batch's files once more before reading them, in one task per file unless told
    otherwise. The source reads these settings from the session with every batch, so they stay set;
    those that the session has already are kept.
    """
    wanted = {
        # Tasks would send the status of each file back, about 500 bytes. Folders on a store that answers
        # slowly are better looked up in tasks; a session for them sets a lower threshold.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": 1_000_000,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 4 * spark.sparkContext.defaultParallelism,
        # Merging the log of files read rewrites it whole, so it is done more rarely than every 10 batches.
        "spark.sql.streaming.fileSource.log.compactInterval": 100,
    }
    for name, value in wanted.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, str(value))


def ship_by_value(module_name: str) -> None:
    """Serialise the pandas UDFs of ``module_name`` by value.

    Python workers then need only pandas, numpy and pyarrow, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
