"""Window counts that are published once, when late rows can no longer change them.

The trends job recounts the windows that late rows touch. This one is for readers that
cannot take corrections: Spark keeps the counts of open hours in its state, closes an hour
when the watermark passes its end, and adds closed hours up into sliding windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

CLOSED_SCHEMA = StructType([
    StructField("kind", StringType()), StructField("window_end", TimestampType()),
    StructField("key", StringType()), StructField("n", LongType())])


def closed_window_counts(occurrences: DataFrame, lateness: str = "1 hour", window: str = "12 hours",
                         time_col: str = "ts") -> DataFrame:
    """(kind, window_end, key, n) of a stream of ``windows.key_occurrences``, each window once.

    The watermark is the latest time seen so far less ``lateness``. A row counts in all its
    windows while its hour ends after the watermark that the batch before left behind, else
    in none. Windows that end after the last watermark are not published yet, and rows
    without a time never count.
    """
    hours = (occurrences.withWatermark(time_col, lateness)
             .groupBy(F.window(time_col, "1 hour").alias("hour"), "kind", "key").agg(F.sum("w").alias("n")))
    return (hours.groupBy(F.window(F.window_time("hour"), window, "1 hour").alias("window"), "kind", "key")
            .agg(F.sum("n").alias("n")).select("kind", F.col("window.end").alias("window_end"), "key", "n"))


def start_closed_windows(occurrences: DataFrame, root: str, checkpoint: str, lateness: str = "1 hour",
                         time_col: str = "ts", trigger: dict | None = None):
    """Append the closed windows of a stream to the table below ``root``, each exactly once."""
    return (closed_window_counts(occurrences, lateness, time_col=time_col).writeStream.outputMode("append")
            .format("parquet").option("path", f"{root}/closed").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_closed_windows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(CLOSED_SCHEMA).parquet(f"{root}/closed")
