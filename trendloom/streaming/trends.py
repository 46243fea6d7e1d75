"""The streaming trends job and its building block, the pane stream.

Each micro-batch is aggregated on its own (no state store): its occurrence
counts per one-hour pane are written under ``panes/day=<date>/merged=0/batch=<id>``
with dynamic partition overwrite. A micro-batch that is replayed after a
failure rewrites exactly its own partitions, and the checkpoint records
which input files each batch consumed, so every row counts once however
late it arrives. Window results are sums over pane partials; a batch
recomputes the windows of the days it touched, reading only the pane
folders of those days and the day before.

Every ``MERGE_EVERY`` batches, the partials of each day are added up into one folder,
``merged=1/batch=<id>``, which stands for all batches up to that id. Readers take a day's
latest such folder and the batches after it, so a merge that fails halfway or is repeated
counts nothing twice. The files it replaces are no longer read and can be deleted.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from trendloom.functions.lexicon import Lexicon
from trendloom.functions.text import sanitize
from trendloom.operators import windows as W
from trendloom.streaming.publish import publish_snapshots
from trendloom.streaming.sources import ensure_table

PANE_SCHEMA = StructType([
    StructField("kind", StringType()), StructField("key", StringType()),
    StructField("pane_end", TimestampType()), StructField("n", LongType()),
    StructField("day", DateType()), StructField("merged", IntegerType()), StructField("batch", LongType())])

WINDOW_SCHEMA = StructType([
    StructField("kind", StringType()), StructField("window_end", TimestampType()),
    StructField("key", StringType()), StructField("n", LongType()), StructField("day", DateType())])

STATS_SCHEMA = StructType([
    StructField("window_end", TimestampType()), StructField("kind", StringType()),
    StructField("n_keys", LongType()), StructField("day", DateType())])

TOP_TEXTS_SCHEMA = StructType([
    StructField("window_end", TimestampType()), StructField("rank", IntegerType()),
    StructField("text", StringType()), StructField("n", LongType()),
    StructField("score", DoubleType()), StructField("day", DateType())])

# Batches after which a day's partial counts are merged.
MERGE_EVERY = 24

# Snapshot lines that one task sorts and writes.
LINES_PER_TASK = 1_000_000


def _day(ts_col: str):
    return F.to_date(F.col(ts_col))


class PaneWriter:
    """foreachBatch function writing the pane partials of one micro-batch."""

    def __init__(self, root: str, stop, terms: Sequence[str],
                 weight: str = "hashtag", time_col: str = "ts",
                 kinds: Sequence[str] = W.KINDS):
        self.root, self.stop, self.terms = root, stop, list(terms)
        self.weight, self.time_col, self.kinds = weight, time_col, list(kinds)

    def batch_panes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        occ = W.key_occurrences(W.tracked(batch, self.terms), self.stop, self.weight,
                                self.time_col, self.kinds)
        return (W.pane_counts(occ, self.time_col)
                .withColumn("day", _day("pane_end"))
                .withColumn("merged", F.lit(0))
                .withColumn("batch", F.lit(batch_id).cast("bigint")))

    def write_panes(self, panes: DataFrame, batch_id: int) -> None:
        _write_panes(panes, self.root)
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            merge_panes(panes.sparkSession, self.root, batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.write_panes(self.batch_panes(batch, batch_id), batch_id)


def touched_windows(pane_ends: Iterable[int], window_panes: int) -> list[int]:
    """Ends of all windows that hold one of the hourly panes, in seconds since 1970."""
    return sorted({end + 3600 * later for end in pane_ends for later in range(window_panes)})


def _utc_day(seconds: int) -> date:
    return date(1970, 1, 1) + timedelta(days=seconds // 86400)


def _write_panes(panes: DataFrame, root: str) -> None:
    (panes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "merged", "batch").parquet(f"{root}/panes"))


def _current_panes(spark: SparkSession, root: str, days: Iterable[date] | None) -> DataFrame:
    """Pane partials that count: each day's latest merged folder, and the batches after it.

    All filters are on partition columns, so only those folders are read.
    """
    panes = spark.read.schema(PANE_SCHEMA).parquet(f"{root}/panes")
    if days is not None:
        panes = panes.where(F.col("day").isin(sorted(days)))
    # One number per day.
    merged = panes.where("merged = 1").groupBy("day").agg(F.max("batch")).collect()
    if not merged:
        return panes
    until = F.coalesce(F.try_element_at(F.create_map(*[F.lit(v) for row in merged for v in row]), F.col("day")), F.lit(-1))
    return panes.where(F.when(F.col("merged") == 1, F.col("batch") == until).otherwise(F.col("batch") > until))


def read_panes(spark: SparkSession, root: str, days: Iterable[date] | None = None) -> DataFrame:
    """Pane counts (kind, key, pane_end, n) over all batches, optionally of some days only."""
    return _current_panes(spark, root, days).groupBy("kind", "key", "pane_end").agg(F.sum("n").cast("bigint").alias("n"))


def merge_panes(spark: SparkSession, root: str, batch_id: int) -> None:
    """Add up the partials of all days that have several, up to and with batch ``batch_id``."""
    folders = _current_panes(spark, root, None).groupBy("day").agg(F.count_distinct("merged", "batch").alias("n"))
    days = [r[0] for r in folders.where("n > 1").select("day").collect()]
    if days:
        _write_panes(read_panes(spark, root, days).withColumn("day", _day("pane_end")).withColumn("merged", F.lit(1))
                     .withColumn("batch", F.lit(batch_id).cast("bigint")).repartition("day"), root)


def start_pane_stream(tweets: DataFrame, root: str, checkpoint: str, stop: Sequence[str],
                      terms: Sequence[str], weight: str = "hashtag", time_col: str = "ts",
                      kinds: Sequence[str] = W.KINDS, trigger: dict | None = None):
    """Start the pane stream over a streaming tweets DataFrame."""
    spark = tweets.sparkSession
    ensure_table(spark, f"{root}/panes", PANE_SCHEMA)
    writer = PaneWriter(root, stop, terms, weight, time_col, kinds)
    return (tweets.writeStream.foreachBatch(writer)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


class TrendWriter(PaneWriter):
    """foreachBatch function of the full trends job.

    After writing its pane partials, a batch recomputes the windows its panes
    fall into. It replaces the count-descending TSV snapshots of those windows
    alone, and the window counts, distinct-key counts and scored top texts of
    the days they end on; days in between stay as they are.
    """

    def __init__(self, root: str, stop: Sequence[str], terms: Sequence[str], lexicon: Lexicon,
                 window_panes: int = 12, top: int = 40, time_col: str = "ts"):
        super().__init__(root, stop, terms, "hashtag", time_col, W.KINDS)
        self.lexicon, self.window_panes, self.top = lexicon, window_panes, top

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        panes = self.batch_panes(batch, batch_id).persist()
        try:
            self.write_panes(panes, batch_id)
            # One number per hour that the batch has tweets of.
            hours = [r[0] for r in panes.select(F.unix_timestamp("pane_end")).distinct().collect()]
            if not hours:
                return
            touched = touched_windows(hours, self.window_panes)
            days = {_utc_day(end) for end in touched}
            # A day's windows reach back into the panes of the days before it.
            back = range(-(-(self.window_panes - 1) // 24) + 1)
            merged = read_panes(spark, self.root, {day - timedelta(days=b) for day in days for b in back})
            counts = (W.slide_panes(merged, self.window_panes)
                      .withColumn("day", _day("window_end"))
                      .where(F.col("day").isin(sorted(days)))
                      .persist())
            self._write_windows(counts, touched)
            counts.unpersist()
        finally:
            panes.unpersist()

    def _write_windows(self, counts: DataFrame, touched: list[int]) -> None:
        dyn = {"partitionOverwriteMode": "dynamic"}
        (counts.select("kind", "window_end", "key", "n", "day").write.mode("overwrite")
         .options(**dyn).partitionBy("day").parquet(f"{self.root}/windows"))
        # Snapshot lines 'key<TAB>n' per kind and window, count descending;
        # line breaks inside keys become spaces so each key stays on one line.
        # A range partitioning on the sort key spreads a huge window over many
        # ordered part files, and the snapshot folders over many tasks. Its
        # partition count is explicit (a task takes up to 32 folders, whose
        # creation costs more than small data, or a million lines), so adaptive
        # execution does not merge it back into one task writing every folder.
        line_key = sanitize(F.col("key"), "line")
        changed = counts.where(F.unix_timestamp("window_end").isin(touched))
        snap = changed.select("kind", F.unix_millis("window_end").alias("window_ms"), "n",
                              F.concat_ws("\t", line_key, F.col("n").cast("string")).alias("value"))
        order = [F.col("kind"), F.col("window_ms"), F.desc("n"), F.col("value")]
        tasks = 1 + max(len(W.KINDS) * len(touched) // 32, changed.count() // LINES_PER_TASK)
        (snap.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
         .select("kind", "window_ms", "value").write.mode("overwrite")
         .partitionBy("kind", "window_ms").text(f"{self.root}/_finished"))
        publish_snapshots(counts.sparkSession, f"{self.root}/_finished", f"{self.root}/trends")
        (W.window_stats(counts).withColumn("day", _day("window_end"))
         .write.mode("overwrite").options(**dyn).partitionBy("day").parquet(f"{self.root}/stats"))
        top = W.top_texts(counts, self.top)
        scored = self.lexicon.add_score(
            top.select("window_end", F.col("rank").cast("int"), "text", "n"), "text")
        (scored.withColumn("day", _day("window_end"))
         .write.mode("overwrite").options(**dyn).partitionBy("day").parquet(f"{self.root}/top_texts"))


def start_trends(tweets: DataFrame, root: str, checkpoint: str, stop: Sequence[str],
                 terms: Sequence[str], lexicon: Lexicon, trigger: dict | None = None,
                 window_panes: int = 12, top: int = 40):
    """Start the trends job over a streaming tweets DataFrame.

    Outputs below ``root``: ``panes``, ``windows`` (kind, window_end, key, n),
    ``trends`` (TSV snapshots, in folders like ``keywords/k-<end in ms>``), ``stats`` and ``top_texts``.
    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default
    processes what is available and stops.
    """
    spark = tweets.sparkSession
    ensure_table(spark, f"{root}/panes", PANE_SCHEMA)
    for name, schema in (("windows", WINDOW_SCHEMA), ("stats", STATS_SCHEMA),
                         ("top_texts", TOP_TEXTS_SCHEMA)):
        ensure_table(spark, f"{root}/{name}", schema)
    ensure_table(spark, f"{root}/trends", StructType([StructField("value", StringType())]), "text")
    writer = TrendWriter(root, stop, terms, lexicon, window_panes, top)
    return (tweets.writeStream.foreachBatch(writer)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def read_windows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(WINDOW_SCHEMA).parquet(f"{root}/windows").drop("day")


def read_stats(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(STATS_SCHEMA).parquet(f"{root}/stats").drop("day")


def read_top_texts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(TOP_TEXTS_SCHEMA).parquet(f"{root}/top_texts").drop("day")


__all__ = ["start_pane_stream", "start_trends", "read_panes", "read_windows",
           "read_stats", "read_top_texts"]
