"""Session helpers: a tuned SparkSession, UTC pinning and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package assumes. AQE re-plans joins and
# coalesces shuffle partitions at run time; skew-join splitting handles hot
# keys; the session clock is UTC because every period in the reports is a
# UTC calendar period.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "trendloom",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; all year, day and hour buckets are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


#: Rows that Spark hands to a Python task at once; the default of 10,000 long texts takes
#: much of an executor's memory.
BATCH_ROWS = 500


def use_small_batches(spark: SparkSession) -> None:
    """Hand rows to Python in small batches; the session keeps that size."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Jobs write checkpoints, stream sinks and lineage-cutting tables below it,
    so that every executor and a restarted driver see the same files.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example an HDFS or object-store path)")
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the session's shared checkpoint folder.

    When the folder is named only in the session settings, it is applied to
    the SparkContext first, so reliable checkpoints land there.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/trendloom/{job}/{uuid.uuid4().hex}"


@contextmanager
def scratch_tables(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that writes a table below the shared folder and reads it back.

    Spark removes the shuffle files behind a table once it is written. The tables
    themselves go when the ``with`` block ends.
    """
    folder = run_dir(spark, job)
    tidy = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def store(df: DataFrame) -> DataFrame:
        path, before = f"{folder}/{uuid.uuid4().hex}", spark.conf.get(tidy)
        spark.conf.set(tidy, "true")
        try:
            df.write.parquet(path)
        finally:
            spark.conf.set(tidy, before)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield store
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)
