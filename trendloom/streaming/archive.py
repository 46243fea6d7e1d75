"""Stream landing jobs: the raw archive, de-duplication and a lateness monitor.

Each job is restartable from its checkpoint without gaps or repeats: the
archive uses Spark's file sink, whose commit log makes every micro-batch
visible exactly once; the other two write per-batch partitions with dynamic
overwrite, so a replayed batch replaces its own output.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType,
)

from trendloom.schemas import TWEETS
from trendloom.streaming.sources import ensure_table

ARCHIVE_SCHEMA = StructType(TWEETS.fields + [StructField("day", DateType())])


def _valid(df: DataFrame):
    return F.col("tweet_id").isNotNull() & F.col("ts").isNotNull() & F.col("text").isNotNull()


def start_archive(tweets: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Append every delivered tweet to ``root/archive``, partitioned by UTC day of ts.

    Rows missing tweet_id, ts or text go to ``root/quarantine`` instead.
    Returns the two streaming queries (archive, quarantine).
    """
    trig = trigger or {"availableNow": True}
    archive = (tweets.where(_valid(tweets)).withColumn("day", F.to_date("ts"))
               .writeStream.format("parquet").partitionBy("day")
               .option("path", f"{root}/archive")
               .option("checkpointLocation", f"{checkpoint}/archive")
               .trigger(**trig).start())
    quarantine = (tweets.where(~F.coalesce(_valid(tweets), F.lit(False)))
                  .writeStream.format("parquet")
                  .option("path", f"{root}/quarantine")
                  .option("checkpointLocation", f"{checkpoint}/quarantine")
                  .trigger(**trig).start())
    return archive, quarantine


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{root}/archive")


DEDUP_SCHEMA = StructType([
    StructField("tweet_id", LongType()), StructField("ts", TimestampType()),
    StructField("received_at", TimestampType()), StructField("text", StringType()),
    StructField("day", DateType()), StructField("batch", LongType())])


class DedupWriter:
    """foreachBatch function keeping the first delivery of each tweet_id.

    Within a batch the copy with the earliest received_at wins; a tweet_id
    already emitted by an earlier batch within ``horizon`` of this batch's
    deliveries is dropped. The look-back reads only the day partitions the
    horizon reaches, so the state it consults is bounded in time.
    """

    def __init__(self, root: str, horizon: timedelta = timedelta(days=1)):
        self.path, self.horizon = f"{root}/dedup", horizon

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col("tweet_id").isNotNull())
        first = (rows.groupBy("tweet_id")
                 .agg(F.min_by(F.struct("ts", "received_at", "text"), "received_at").alias("r"))
                 .select("tweet_id", "r.ts", "r.received_at", "r.text")).persist()
        try:
            lo = first.agg(F.min("received_at")).first()[0]
            if lo is None:
                return
            since = (lo - self.horizon).date()
            seen = (spark.read.schema(DEDUP_SCHEMA).parquet(self.path)
                    .where((F.col("day") >= F.lit(since)) & (F.col("batch") < batch_id))
                    .select("tweet_id"))
            fresh = first.join(seen, "tweet_id", "left_anti")
            (fresh.withColumn("day", F.to_date("received_at"))
             .withColumn("batch", F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day", "batch").parquet(self.path))
        finally:
            first.unpersist()


def start_dedup(tweets: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                horizon: timedelta = timedelta(days=1)):
    ensure_table(tweets.sparkSession, f"{root}/dedup", DEDUP_SCHEMA)
    return (tweets.writeStream.foreachBatch(DedupWriter(root, horizon))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_dedup(spark: SparkSession, root: str) -> DataFrame:
    return (spark.read.schema(DEDUP_SCHEMA).parquet(f"{root}/dedup")
            .select("tweet_id", "ts", "received_at", "text"))


LATENESS_SCHEMA = StructType([
    StructField("hour", TimestampType()), StructField("received", LongType()),
    StructField("late", LongType()), StructField("max_delay_s", DoubleType()),
    StructField("day", DateType()), StructField("batch", LongType())])


def delay_seconds(received="received_at", ts="ts"):
    return ((F.unix_micros(F.col(received)) - F.unix_micros(F.col(ts))) / 1e6).cast("double")


class LatenessWriter:
    """foreachBatch function writing per-batch lateness partials per arrival hour."""

    def __init__(self, root: str, late_after_s: float = 600.0):
        self.path, self.late_after_s = f"{root}/lateness", late_after_s

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        delay = delay_seconds()
        partial = (batch.groupBy(F.date_trunc("hour", "received_at").alias("hour"))
                   .agg(F.count(F.lit(1)).alias("received"),
                        F.count_if(delay > self.late_after_s).alias("late"),
                        F.max(delay).alias("max_delay_s")))
        (partial.withColumn("day", F.to_date("hour"))
         .withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch").parquet(self.path))


def start_lateness(tweets: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    ensure_table(tweets.sparkSession, f"{root}/lateness", LATENESS_SCHEMA)
    return (tweets.writeStream.foreachBatch(LatenessWriter(root))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Merge the per-batch partials into one row per arrival hour."""
    parts = spark.read.schema(LATENESS_SCHEMA).parquet(f"{root}/lateness")
    return (parts.groupBy("hour")
            .agg(F.sum("received").cast("bigint").alias("received"),
                 F.sum("late").cast("bigint").alias("late"),
                 F.max("max_delay_s").alias("max_delay_s"))
            .select("hour", "received", "late",
                    (F.col("late") / F.col("received")).cast("double").alias("late_share"),
                    "max_delay_s"))
