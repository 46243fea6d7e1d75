"""Loading dump files as they arrive, with a ledger of what each of them brought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from trendloom.functions.time import epoch_seconds
from trendloom.plans.common import job_dir, tables
from trendloom.plans.posts import _SECS, write_clean_posts
from trendloom.session import checkpointed
from trendloom.streaming.sources import ensure_table

LEDGER_SCHEMA = StructType([
    StructField("load", LongType()), StructField("rows", LongType()), StructField("quarantined", LongType()),
    StructField("new_posts", LongType()), StructField("source_file", StringType())])


def load_dumps(raw: DataFrame, out: str) -> DataFrame:
    """Load the dump files in ``raw`` into the clean posts table below ``out``; returns the ledger.

    Files that come together count as loaded in order of name. What earlier loads brought
    stays. A file that is loaded again replaces its own rows and its line in the ledger,
    and keeps its place there; the same file again thus changes nothing. The ledger is
    written last: after a failure, load the same files again.
    """
    spark, ledger = raw.sparkSession, f"{out}/_loads"
    ensure_table(spark, ledger, LEDGER_SCHEMA)
    posts = write_clean_posts(raw, out)
    known = checkpointed(spark.read.schema(LEDGER_SCHEMA).parquet(ledger).select("source_file", "load"))
    number = (known.agg(F.max("load")).first()[0] or 0) + 1
    counts = raw.groupBy("source_file").agg(
        F.count("*").alias("rows"), F.count_if(epoch_seconds("created_utc").isNull()).alias("quarantined"))
    added = posts.groupBy("source_file").agg(F.count("*").alias("new_posts"))
    (counts.join(added, "source_file", "left").join(known, "source_file", "left")
     .select(F.coalesce("load", F.lit(number)).alias("load"), "rows", "quarantined",
             F.coalesce("new_posts", F.lit(0)).alias("new_posts"), "source_file")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(ledger))
    return read_ledger(spark, out)


def read_ledger(spark: SparkSession, out: str) -> DataFrame:
    """Per dump file: rows, those without a time, posts added, repeats, and posts in the table after it."""
    # One row per monthly file, so the running total needs no partitions.
    order = Window.orderBy("load", "source_file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{out}/_loads").select(
        "source_file", "rows", "quarantined", "new_posts",
        (F.col("rows") - F.col("quarantined") - F.col("new_posts")).alias("repeated"),
        F.sum("new_posts").over(order).alias("table_posts"))


def incremental_dump_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all dumps but the newest, then that one into the same table; one line per file."""
    (posts,) = tables(spark, data_dir, "posts")
    out = job_dir(spark, "incremental_dump_load")
    newest = posts.agg(F.max("source_file")).first()[0]
    load_dumps(posts.where(F.col("source_file") != newest), out)
    return load_dumps(posts.where(F.col("source_file") == newest), out)


INCREMENTAL_DUMP_LOAD_SQL = f"""
WITH p AS (SELECT post_id, source_file, ({_SECS}) AS secs FROM posts),
timed AS (SELECT post_id, source_file, secs IS NOT NULL AND secs < 253402300800 AS ok FROM p),
firsts AS (SELECT post_id, min(source_file) AS source_file FROM timed WHERE ok GROUP BY post_id),
added AS (SELECT source_file, count(*) AS new_posts FROM firsts GROUP BY source_file),
files AS (SELECT source_file, count(*) AS n, count(*) FILTER (WHERE ok IS NOT TRUE) AS q FROM timed GROUP BY source_file)
SELECT source_file, n AS rows, q AS quarantined, coalesce(new_posts, 0) AS new_posts,
  n - q - coalesce(new_posts, 0) AS repeated,
  CAST(sum(coalesce(new_posts, 0)) OVER (ORDER BY source_file) AS BIGINT) AS table_posts
FROM files LEFT JOIN added USING (source_file)
"""
