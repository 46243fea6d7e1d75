"""The trend stream's output files: window snapshots and the driver report log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.text import _SPACE_CLASS
from trendloom.session import checkpointed

# Snapshot paths: trends/<kind>/<letter>-<epoch ms>/part-NNNNN, as the trends job
# writes them, or a partitioned layout: kind=<kind>/.../window_ms=<ms>/part-*.
_KIND = r"^.*trends/([^/]+)/"
_WINDOW_MS = r"trends/[^/]+/[A-Za-z]-([0-9]+)(?:/|\z)"
_KIND_PART = r"(?:^|/)kind=([^/]+)/"
_WINDOW_PART = r"/window_ms=([0-9]+)(?:/|\z)"
# A line's count follows its last tab; the key keeps any earlier tabs.
_LAST_TAB = r"(?s)^(.*)\t([^\t]*)\z"
_TRIM = rf"^[{_SPACE_CLASS}]+|[{_SPACE_CLASS}]+\z"


def read_snapshot_lines(spark: SparkSession, root: str) -> DataFrame:
    """(file_path, line) for every line of every snapshot file below ``root``."""
    return (spark.read.option("recursiveFileLookup", "true").text(root)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")))


def split_snapshot_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse snapshot lines into (valid, quarantine).

    valid: (kind, window_end, key, n) for lines whose text after the last
    tab, trimmed, is ASCII digits. quarantine: (file_path, line) of the rest.
    """
    has_tab = F.col("line").contains("\t")
    key = F.regexp_extract("line", _LAST_TAB, 1)
    count_text = F.regexp_replace(F.regexp_extract("line", _LAST_TAB, 2), _TRIM, "")
    n = F.when(has_tab & count_text.rlike(r"^[0-9]+\z"), count_text.try_cast("bigint"))
    # The partitioned layout decides where it is there: it can lie below a folder named trends.
    partitioned = F.col("file_path").rlike(_KIND_PART)
    ms = F.when(partitioned, F.regexp_extract("file_path", _WINDOW_PART, 1)).otherwise(
        F.regexp_extract("file_path", _WINDOW_MS, 1))
    kind = F.when(partitioned, F.regexp_extract("file_path", _KIND_PART, 1)).otherwise(
        F.regexp_extract("file_path", _KIND, 1))
    parsed = lines.select(
        "file_path", "line",
        kind.alias("kind"),
        F.when(ms != "", F.timestamp_millis(ms.try_cast("bigint"))).alias("window_end"),
        key.alias("key"), n.alias("n"))
    valid = parsed.where(F.col("n").isNotNull()).select("kind", "window_end", "key", "n")
    quarantine = parsed.where(F.col("n").isNull()).select("file_path", "line")
    return valid, quarantine


def snapshot_hours(valid: DataFrame) -> DataFrame:
    """(hour, kind, key, n) summed over every snapshot and part file of each UTC hour."""
    return (valid.groupBy(F.date_trunc("hour", "window_end").alias("hour"), "kind", "key")
            .agg(F.sum("n").cast("bigint").alias("n")))


# Driver log lines.
_TIME_LINE = (r"^[A-Z][a-z]{2} ([A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) "
              r"(CST|CDT) ([0-9]{4})\z")
_SCORED = r"(?s)^(.*)\t([0-9]+)\t(-?[0-9]+\.[0-9]+)\z"
# UTC offsets of the Chicago zone labels, in hours.
ZONE_OFFSETS = {"CST": 6, "CDT": 5}


def log_time(line: Column) -> Column:
    """UTC time of a log time line like 'Thu Apr 14 16:23:46 CDT 2016', else null.

    The wall-clock time is read as UTC and shifted by the offset its zone
    label names, which also settles the repeated hour when clocks go back.
    """
    trimmed = F.regexp_replace(line, _TRIM, "")
    wall = F.concat_ws(" ", F.regexp_extract(trimmed, _TIME_LINE, 1),
                       F.regexp_extract(trimmed, _TIME_LINE, 3))
    zone = F.regexp_extract(trimmed, _TIME_LINE, 2)
    offset = F.when(zone == "CST", F.lit(ZONE_OFFSETS["CST"])).when(
        zone == "CDT", F.lit(ZONE_OFFSETS["CDT"]))
    local = F.try_to_timestamp(wall, F.lit("MMM dd HH:mm:ss yyyy"))
    return F.when(trimmed.rlike(_TIME_LINE) & offset.isNotNull(),
                  F.timestamp_seconds(F.unix_seconds(local) + offset * 3600))


def classify_log_lines(lines: DataFrame) -> DataFrame:
    """Add the time of time lines and the (text, n, score) of scored lines."""
    line = F.col("line")
    scored = line.rlike(_SCORED)
    return lines.select(
        "file_path", "line_no",
        log_time(line).alias("time"),
        F.when(scored, F.regexp_extract(line, _SCORED, 1)).alias("text"),
        F.when(scored, F.regexp_extract(line, _SCORED, 2).try_cast("bigint")).alias("n"),
        F.when(scored, F.regexp_extract(line, _SCORED, 3).try_cast("double")).alias("score"))


def read_log_lines(spark: SparkSession, paths) -> DataFrame:
    """(file_path, line_no, line) of log files, numbered from 1 within each file.

    A large file is read in several splits by as many tasks. A line's number is its place
    within its split plus the lines of the splits before it, so only one row for each split
    is brought together. The lines are checkpointed, which keeps their places fixed when
    a task is repeated. Lines end with a line feed, with or without a carriage return.
    """
    lines = checkpointed(spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"), F.regexp_replace("value", r"\r\z", "").alias("line")))
    splits = lines.groupBy("file_path", "_split").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_path", "_split", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    return lines.join(splits, ["file_path", "_split"]).select(
        "file_path", (F.col("_id") - F.col("_first") + F.col("_before") + 1).cast("int").alias("line_no"), "line")
