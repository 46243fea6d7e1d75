"""Events in the tweet stream, such as live debates: bursts of tweets, and what is said in them.

The stream keeps one row per hour and candidate in Spark's own state, so late rows of any
age still count. Each micro-batch writes that small table whole, in turn to one of two
folders; a batch that fails halfway or is repeated leaves the other folder's table in
place. Events are found from the latest table, so a restart loses none and repeats none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from trendloom.functions.lexicon import Lexicon
from trendloom.operators.mentions import mentioned
from trendloom.streaming.sources import ensure_table

HOUR = 3600
HOURS_SCHEMA = StructType([
    StructField("hour", LongType()), StructField("candidate", StringType()), StructField("n", LongType()),
    StructField("score", DoubleType()), StructField("batch", LongType()), StructField("slot", IntegerType())])


def hourly_mentions(tweets: DataFrame, names: Sequence[str], lexicon: Lexicon) -> DataFrame:
    """(hour, candidate, n, score): tweets naming each candidate and the sum of their scores.

    Rows without a candidate count all tweets of the hour. Hours are in seconds since 1970.
    The lexicon must be small enough to be shipped with the plan.
    """
    named = F.filter(mentioned(F.col("text"), names, ignore_case=True), lambda name: name.isNotNull())
    everyone = F.array(F.lit(None).cast("string"))
    return (tweets.select((F.floor(F.unix_seconds("ts") / HOUR) * HOUR).cast("bigint").alias("hour"),
                          lexicon.score("text").alias("score"),
                          F.explode(F.concat(everyone, F.coalesce(named, F.array().cast("array<string>")))).alias("candidate"))
            .groupBy("hour", "candidate").agg(F.count("*").alias("n"), F.sum("score").alias("score")))


def start_hourly_mentions(tweets: DataFrame, root: str, checkpoint: str, names: Sequence[str],
                          lexicon: Lexicon, trigger: dict | None = None):
    """Keep the table of hours up to date from a streaming DataFrame of tweets."""
    ensure_table(tweets.sparkSession, f"{root}/hours", HOURS_SCHEMA)

    def write(hours: DataFrame, batch_id: int) -> None:
        # One row per hour and candidate fits one file, which appears whole or not at all.
        (hours.withColumn("batch", F.lit(batch_id).cast("bigint")).withColumn("slot", F.lit(batch_id % 2))
         .coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slot").parquet(f"{root}/hours"))

    return (hourly_mentions(tweets, names, lexicon).writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def read_hours(spark: SparkSession, root: str) -> DataFrame:
    hours = spark.read.schema(HOURS_SCHEMA).parquet(f"{root}/hours")
    latest = hours.agg(F.max("batch")).first()[0]
    return hours.where(F.col("batch") == latest).select("hour", "candidate", "n", "score")


def find_events(hours: DataFrame, factor: int = 3, back: int = 24) -> DataFrame:
    """(start, end): the longest runs of busy hours.

    An hour is busy with more than ``factor`` times the mean of the hours before it that
    have tweets, ``back`` hours at most. One row per hour goes through one task.
    """
    before = Window.orderBy("hour").rangeBetween(-back * HOUR, -HOUR)
    totals = hours.where(F.col("candidate").isNull()).select(
        "hour", "n", F.sum("n").over(before).alias("sum"), F.count("n").over(before).alias("count"))
    busy = totals.where(F.col("n") * F.col("count") > factor * F.col("sum"))
    run = F.col("hour") - HOUR * F.row_number().over(Window.orderBy("hour"))
    return (busy.select("hour", run.alias("run")).groupBy("run")
            .agg(F.min("hour").alias("start"), (F.max("hour") + HOUR).alias("end")).select("start", "end"))


def event_sentiment(hours: DataFrame, names: Sequence[str], back: int = 24) -> DataFrame:
    """Each event with each candidate: tweets and mean score during it and in the hours before."""
    spans = find_events(hours, back=back).select(
        "start", "end", F.explode(F.array(*map(F.lit, names)).cast("array<string>")).alias("candidate"))
    by_hour = spans.withColumn("hour", F.explode(F.sequence(
        F.col("start") - back * HOUR, F.col("end") - HOUR, F.lit(HOUR).cast("bigint"))))
    during = F.col("hour") >= F.col("start")

    def total(column: str, when) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0))

    sums = by_hour.join(hours, ["hour", "candidate"], "left").groupBy("start", "end", "candidate").agg(
        total("n", during).alias("tweets"), total("score", during).alias("score"),
        total("n", ~during).alias("tweets_before"), total("score", ~during).alias("score_before"))
    return sums.select(
        F.timestamp_seconds("start").alias("event_start"), F.timestamp_seconds("end").alias("event_end"), "candidate",
        "tweets", F.when(F.col("tweets") > 0, F.col("score") / F.col("tweets")).alias("mean_score"),
        "tweets_before", F.when(F.col("tweets_before") > 0, F.col("score_before") / F.col("tweets_before"))
        .alias("mean_score_before"))
