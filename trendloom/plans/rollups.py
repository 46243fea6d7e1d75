"""Rollups over the trend stream's files: daily and hourly reports, peak hours.

Snapshot lines and the driver log are parsed once into typed rows; every
report is an aggregate over them. Ranked lists of keys per hour are built
with a per-task top-k before the shuffle, so a busy hour never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from trendloom.functions.lexicon import Lexicon
from trendloom.functions.time import hour_label
from trendloom.operators.ranking import top_k, top_k_per_group
from trendloom.operators.sequence import carry_forward, rank_within_groups
from trendloom.plans.common import job_dir, tables
from trendloom.plans.tweets import run_trends
from trendloom.session import checkpointed
from trendloom.sources.snapshots import (
    classify_log_lines, read_snapshot_lines, snapshot_hours, split_snapshot_lines,
)
from trendloom.streaming.trends import read_top_texts


def _key_order() -> list[Column]:
    return [F.desc("n"), F.asc("key")]


# -- parsing ---------------------------------------------------------------

def parse_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed snapshot rows; lines without an integer count are quarantined."""
    (lines,) = tables(spark, data_dir, "snapshot_lines")
    valid, quarantine = split_snapshot_lines(lines)
    quarantine.write.mode("errorifexists").parquet(job_dir(spark, "parse_snapshots") + "/quarantine")
    return valid


_SNAP_SQL = """snap AS (
  SELECT regexp_extract(file_path, 'trends/([^/]+)/', 1) AS kind,
         make_timestamp(CAST(regexp_extract(file_path, 'trends/[^/]+/[A-Za-z]-([0-9]+)', 1)
                             AS BIGINT) * 1000) AS window_end,
         regexp_extract(line, '(?s)^(.*)\\t([^\\t]*)$', 1) AS key,
         TRY_CAST(trim(regexp_extract(line, '(?s)^(.*)\\t([^\\t]*)$', 2), ' \\t\\r\\n') AS BIGINT)
           AS n
  FROM snapshot_lines
  WHERE strpos(line, chr(9)) > 0
    AND regexp_full_match(trim(regexp_extract(line, '(?s)^(.*)\\t([^\\t]*)$', 2), ' \\t\\r\\n'),
                          '[0-9]+')),
hours AS (
  SELECT make_timestamp(CAST(floor(epoch_us(window_end) / 3600000000) * 3600000000 AS BIGINT))
           AS hour, kind, key, CAST(sum(n) AS BIGINT) AS n
  FROM snap GROUP BY ALL)"""

PARSE_SNAPSHOTS_SQL = f"WITH {_SNAP_SQL}\nSELECT kind, window_end, key, n FROM snap"


def parsed_log(report_lines: DataFrame) -> DataFrame:
    """Scored log lines with the time of the latest earlier time line of their file."""
    classified = classify_log_lines(report_lines)
    timed = carry_forward(classified, "time", ["file_path"], "line_no", out="window_end")
    return (timed.where(F.col("text").isNotNull() & F.col("window_end").isNotNull())
            .select("file_path", "line_no", "window_end", "text", "n", "score"))


def parse_report_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed scored texts of the driver log."""
    (lines,) = tables(spark, data_dir, "report_lines")
    return parsed_log(lines)


_LOG_SQL = """cl AS (
  SELECT file_path, line_no, line, trim(line, ' \\t\\r\\n') AS tl FROM report_lines),
tl AS (
  SELECT file_path, line_no,
    CASE WHEN regexp_full_match(tl,
           '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} (CST|CDT) [0-9]{4}')
         THEN strptime(substr(tl, 5, 15) || ' ' || substr(tl, 25, 4), '%b %d %H:%M:%S %Y')
              + CASE WHEN substr(tl, 21, 3) = 'CST' THEN INTERVAL 6 HOUR ELSE INTERVAL 5 HOUR END
    END AS time,
    CASE WHEN regexp_full_match(line, '(?s)(.*)\\t([0-9]+)\\t(-?[0-9]+\\.[0-9]+)')
         THEN regexp_extract(line, '(?s)^(.*)\\t([0-9]+)\\t(-?[0-9]+\\.[0-9]+)$', 1) END AS text,
    CASE WHEN regexp_full_match(line, '(?s)(.*)\\t([0-9]+)\\t(-?[0-9]+\\.[0-9]+)')
         THEN CAST(regexp_extract(line, '(?s)^(.*)\\t([0-9]+)\\t(-?[0-9]+\\.[0-9]+)$', 2) AS BIGINT)
    END AS n,
    CASE WHEN regexp_full_match(line, '(?s)(.*)\\t([0-9]+)\\t(-?[0-9]+\\.[0-9]+)')
         THEN CAST(regexp_extract(line, '(?s)^(.*)\\t([0-9]+)\\t(-?[0-9]+\\.[0-9]+)$', 3) AS DOUBLE)
    END AS score
  FROM cl),
carried AS (
  SELECT *, last_value(time IGNORE NULLS) OVER (PARTITION BY file_path ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS window_end FROM tl),
log AS (SELECT file_path, line_no, window_end, text, n, score FROM carried
        WHERE text IS NOT NULL AND window_end IS NOT NULL),
sent AS (
  SELECT make_timestamp(CAST(floor(epoch_us(window_end) / 3600000000) * 3600000000 AS BIGINT))
           AS hour, CAST(sum(n) AS BIGINT) AS n,
         CASE WHEN sum(n) > 0 THEN sum(score * n) / sum(n) END::DOUBLE AS sentiment
  FROM log GROUP BY 1)"""

PARSE_REPORT_LOG_SQL = f"WITH {_LOG_SQL}\nSELECT * FROM log"


# -- reports ---------------------------------------------------------------

def hourly_sentiment_of(log: DataFrame) -> DataFrame:
    """Count-weighted mean score per UTC hour of the scored log lines."""
    return (log.groupBy(F.date_trunc("hour", "window_end").alias("hour"))
            .agg(F.sum("n").cast("bigint").alias("n"),
                 F.sum(F.col("score") * F.col("n")).alias("_w"))
            .select("hour", "n", F.when(F.col("n") > 0, F.col("_w") / F.col("n"))
                    .cast("double").alias("sentiment")))


def hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-weighted mean sentiment per hour over the scored top texts."""
    (lines,) = tables(spark, data_dir, "report_lines")
    return hourly_sentiment_of(parsed_log(lines))


HOURLY_SENTIMENT_SQL = f"WITH {_LOG_SQL}\nSELECT * FROM sent"


def _hours(spark: SparkSession, data_dir: str) -> DataFrame:
    (lines,) = tables(spark, data_dir, "snapshot_lines")
    valid, _ = split_snapshot_lines(lines)
    return snapshot_hours(valid)


def daily_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top keywords per UTC day, summed over the day's keyword snapshots."""
    (lines,) = tables(spark, data_dir, "snapshot_lines")
    valid, _ = split_snapshot_lines(lines)
    per_day = (valid.where(F.col("kind") == "keywords")
               .groupBy(F.to_date("window_end").alias("day"), "key")
               .agg(F.sum("n").cast("bigint").alias("n")))
    return (top_k_per_group(per_day, ["day"], _key_order(), k)
            .select("day", F.col("rank").cast("int"), F.col("key").alias("keyword"), "n"))


DAILY_KEYWORDS_SQL = f"""WITH {_SNAP_SQL},
d AS (SELECT CAST(window_end AS DATE) AS day, key, CAST(sum(n) AS BIGINT) AS n FROM snap
      WHERE kind = 'keywords' GROUP BY ALL),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, key) AS INTEGER)
             AS rank, key AS keyword, n FROM d)
SELECT * FROM r WHERE rank <= 10
"""


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets per UTC hour, summed from the text-count snapshots."""
    hours = _hours(spark, data_dir)
    return (hours.where(F.col("kind") == "tweets").groupBy("hour")
            .agg(F.sum("n").cast("bigint").alias("tweets")))


HOURLY_VOLUME_SQL = f"""WITH {_SNAP_SQL}
SELECT hour, CAST(sum(n) AS BIGINT) AS tweets FROM hours WHERE kind = 'tweets' GROUP BY hour
"""


def hourly_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-weighted mean -1/0/1 polarity per hour over every counted text."""
    lines, words = tables(spark, data_dir, "snapshot_lines", "sentiment_words")
    lex = Lexicon.from_table(words)
    valid, _ = split_snapshot_lines(lines)
    texts = lex.add_polarity(valid.where(F.col("kind") == "tweets"), "key", "_pol")
    return (texts.groupBy(F.date_trunc("hour", "window_end").alias("hour"))
            .agg(F.sum("n").cast("bigint").alias("n"),
                 F.sum(F.col("n") * F.col("_pol")).alias("_w"))
            .select("hour", "n", F.when(F.col("n") != 0, F.col("_w") / F.col("n"))
                    .cast("double").alias("polarity")))


HOURLY_POLARITY_SQL = f"""WITH {_SNAP_SQL},
lex AS (SELECT list(word) FILTER (WHERE polarity = 1) AS pos,
               list(word) FILTER (WHERE polarity = -1) AS neg FROM sentiment_words),
p AS (SELECT make_timestamp(CAST(floor(epoch_us(window_end) / 3600000000) * 3600000000 AS BIGINT))
               AS hour, n,
             sign(len(list_filter(regexp_extract_all(lower(key), '[a-z0-9]+'),
                                  lambda x: list_contains(lex.pos, x)))
                  - len(list_filter(regexp_extract_all(lower(key), '[a-z0-9]+'),
                                  lambda x: list_contains(lex.neg, x)))) AS pol
      FROM snap, lex WHERE kind = 'tweets')
SELECT hour, CAST(sum(n) AS BIGINT) AS n,
       CASE WHEN sum(n) <> 0 THEN sum(n * pol) / sum(n) END::DOUBLE AS polarity
FROM p GROUP BY hour
"""


def hourly_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key of each hour and kind, ranked by summed count (ties by key)."""
    hours = _hours(spark, data_dir)
    ranked = rank_within_groups(hours, ["hour", "kind"], _key_order())
    return ranked.select("hour", "kind", "rank", "key", "n")


HOURLY_RANKINGS_SQL = f"""WITH {_SNAP_SQL}
SELECT hour, kind,
       CAST(row_number() OVER (PARTITION BY hour, kind ORDER BY n DESC, key) AS INTEGER) AS rank,
       key, n
FROM hours
"""


# -- hour reports with ranked lists ---------------------------------------

KEY_LIST = "array<struct<key:string,n:bigint>>"


def hour_lists(hours: DataFrame, chosen: DataFrame, kinds=("keywords", "hashtags"),
               k: int = 10) -> DataFrame:
    """(hour, keywords, hashtags): the first k keys of each kind in the chosen hours.

    ``chosen`` holds a handful of hours (a top-n report), so it is broadcast
    to select their rows before the per-hour top-k.
    """
    return key_lists(hours.join(F.broadcast(chosen.select("hour")), "hour"), kinds, k)


def key_lists(hours: DataFrame, kinds=("keywords", "hashtags"), k: int = 10) -> DataFrame:
    """(hour, keywords, hashtags): the first k keys of each kind in every hour that has any."""
    top = top_k_per_group(hours.where(F.col("kind").isin(list(kinds))), ["hour", "kind"], _key_order(), k)
    lists = (top.groupBy("hour")
             .pivot("kind", list(kinds))
             .agg(F.array_sort(F.collect_list(F.struct("rank", "key", "n"))).alias("l")))
    out = lists
    for kind in kinds:
        out = out.withColumn(kind, F.transform(
            F.coalesce(F.col(kind), F.array()), lambda s: F.struct(
                s.getField("key").alias("key"), s.getField("n").cast("bigint").alias("n"))))
    return out.select("hour", *kinds)


def _with_lists(chosen: DataFrame, hours: DataFrame) -> DataFrame:
    return _add_lists(chosen, hour_lists(hours, chosen))


def _add_lists(chosen: DataFrame, lists: DataFrame) -> DataFrame:
    empty = F.array().cast(KEY_LIST)
    return (chosen.join(lists, "hour", "left")
            .withColumn("keywords", F.coalesce(F.col("keywords").cast(KEY_LIST), empty))
            .withColumn("hashtags", F.coalesce(F.col("hashtags").cast(KEY_LIST), empty)))


def peak_hours_of(hours: DataFrame, sentiment: DataFrame, n: int = 10) -> DataFrame:
    volume = (hours.where(F.col("kind") == "tweets").groupBy("hour")
              .agg(F.sum("n").cast("bigint").alias("tweets")))
    top = top_k(volume, [F.desc("tweets"), F.asc("hour")], n)
    # Only the chosen hours' sentiment is needed: the top-n hours (n rows) are
    # broadcast to pick those rows out before the left join.
    picked = sentiment.select("hour", "sentiment").join(F.broadcast(top.select("hour")), "hour")
    with_sent = top.join(picked, "hour", "left")
    return (_with_lists(with_sent, hours)
            .select(F.col("rank").cast("int"), "hour", hour_label("hour").alias("label"),
                    "tweets", F.coalesce("sentiment", F.lit(0.0)).alias("sentiment"),
                    "keywords", "hashtags"))


def peak_hours(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The busiest hours with volume, sentiment and their top keywords and hashtags."""
    lines, report = tables(spark, data_dir, "snapshot_lines", "report_lines")
    valid, _ = split_snapshot_lines(lines)
    # Kept, so that the lines are parsed once for the volume and the lists.
    hours = checkpointed(snapshot_hours(valid))
    sentiment = hourly_sentiment_of(parsed_log(report))
    return peak_hours_of(hours, sentiment, n)


def extreme_hours_of(hours: DataFrame, sentiment: DataFrame, n: int = 5,
                     highest: bool = True) -> DataFrame:
    scored = sentiment.where(F.col("sentiment").isNotNull()).select("hour", "sentiment")
    order = [F.desc("sentiment") if highest else F.asc("sentiment"), F.asc("hour")]
    top = top_k(scored, order, n)
    return (_with_lists(top, hours)
            .select(F.col("rank").cast("int"), "hour", hour_label("hour").alias("label"),
                    "sentiment", "keywords", "hashtags"))


def most_positive_hours(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The hours of highest sentiment with their top keywords and hashtags."""
    lines, report = tables(spark, data_dir, "snapshot_lines", "report_lines")
    valid, _ = split_snapshot_lines(lines)
    sentiment = checkpointed(hourly_sentiment_of(parsed_log(report)))
    return extreme_hours_of(snapshot_hours(valid), sentiment, n, highest=True)


def most_negative_hours(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The hours of lowest sentiment, worst first, with their top keywords and hashtags."""
    lines, report = tables(spark, data_dir, "snapshot_lines", "report_lines")
    valid, _ = split_snapshot_lines(lines)
    sentiment = checkpointed(hourly_sentiment_of(parsed_log(report)))
    return extreme_hours_of(snapshot_hours(valid), sentiment, n, highest=False)


def _label_sql(h: str) -> str:
    def clock(t):
        return (f"(CASE WHEN hour({t}) % 12 = 0 THEN 12 ELSE hour({t}) % 12 END)::VARCHAR || "
                f"CASE WHEN hour({t}) < 12 THEN 'am' ELSE 'pm' END")
    return (f"strftime({h}, '%b %d') || ' ' || {clock(h + ' - INTERVAL 1 HOUR')} || '-' || "
            f"{clock(h)}")


def _lists_sql(sel: str) -> str:
    return f"""lists AS (
  SELECT hour, kind, list(struct_pack(key := key, n := n) ORDER BY n DESC, key) AS l
  FROM (SELECT h.*, row_number() OVER (PARTITION BY h.hour, h.kind ORDER BY h.n DESC, h.key) AS r
        FROM hours h WHERE h.hour IN (SELECT hour FROM {sel})
          AND h.kind IN ('keywords', 'hashtags'))
  WHERE r <= 10 GROUP BY hour, kind)"""


PEAK_HOURS_SQL = f"""WITH {_SNAP_SQL}, {_LOG_SQL},
vol AS (SELECT hour, CAST(sum(n) AS BIGINT) AS tweets FROM hours WHERE kind = 'tweets'
        GROUP BY hour),
top AS (SELECT hour, tweets, CAST(row_number() OVER (ORDER BY tweets DESC, hour) AS INTEGER)
               AS rank FROM vol ORDER BY tweets DESC, hour LIMIT 10),
{_lists_sql('top')}
SELECT t.rank, t.hour, {_label_sql('t.hour')} AS label, t.tweets,
       coalesce(s.sentiment, 0.0)::DOUBLE AS sentiment,
       coalesce((SELECT l FROM lists WHERE lists.hour = t.hour AND kind = 'keywords'), [])
         AS keywords,
       coalesce((SELECT l FROM lists WHERE lists.hour = t.hour AND kind = 'hashtags'), [])
         AS hashtags
FROM top t LEFT JOIN sent s ON s.hour = t.hour
"""


def _extreme_sql(desc: bool) -> str:
    direction = "DESC" if desc else "ASC"
    return f"""WITH {_SNAP_SQL}, {_LOG_SQL},
top AS (SELECT hour, sentiment, CAST(row_number() OVER (ORDER BY sentiment {direction}, hour)
               AS INTEGER) AS rank
        FROM sent WHERE sentiment IS NOT NULL ORDER BY sentiment {direction}, hour LIMIT 5),
{_lists_sql('top')}
SELECT t.rank, t.hour, {_label_sql('t.hour')} AS label, t.sentiment,
       coalesce((SELECT l FROM lists WHERE lists.hour = t.hour AND kind = 'keywords'), [])
         AS keywords,
       coalesce((SELECT l FROM lists WHERE lists.hour = t.hour AND kind = 'hashtags'), [])
         AS hashtags
FROM top t
"""


MOST_POSITIVE_HOURS_SQL = _extreme_sql(True)
MOST_NEGATIVE_HOURS_SQL = _extreme_sql(False)


def hourly_top_texts_scored_rollup(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    """Hourly sentiment of the top texts from the snapshots, beside that of the driver log.

    The difference shows hours where the log missed windows or was scored with
    other words.
    """
    lines, report, words = tables(spark, data_dir, "snapshot_lines", "report_lines", "sentiment_words")
    valid, _ = split_snapshot_lines(lines)
    texts = (valid.where(F.col("kind") == "tweets").groupBy("window_end", "key")
             .agg(F.sum("n").cast("bigint").alias("n")))
    top = top_k_per_group(texts, ["window_end"], _key_order(), k)
    scored = Lexicon.from_table(words).add_score(top.select("window_end", "key", "n"), "key")
    logged = hourly_sentiment_of(parsed_log(report)).select("hour", F.col("sentiment").alias("log_sentiment"))
    return (hourly_sentiment_of(scored).join(logged, "hour", "left")
            .withColumn("difference", F.col("sentiment") - F.col("log_sentiment")))


HOURLY_TOP_TEXTS_SCORED_ROLLUP_SQL = f"""WITH {_SNAP_SQL}, {_LOG_SQL},
lex AS (SELECT list(word) FILTER (WHERE polarity = 1) AS pos,
               list(word) FILTER (WHERE polarity = -1) AS neg FROM sentiment_words),
summed AS (SELECT window_end, key, sum(n) AS n FROM snap WHERE kind = 'tweets' GROUP BY ALL),
texts AS (SELECT * FROM summed
          QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY n DESC, key) <= 40),
hits AS (SELECT window_end, n,
                len(list_filter(regexp_extract_all(lower(key), '[a-z0-9]+'),
                                lambda x: list_contains(lex.pos, x))) AS p,
                len(list_filter(regexp_extract_all(lower(key), '[a-z0-9]+'),
                                lambda x: list_contains(lex.neg, x))) AS q
         FROM texts, lex),
own AS (SELECT make_timestamp(CAST(floor(epoch_us(window_end) / 3600000000) * 3600000000 AS BIGINT)) AS hour,
               CAST(sum(n) AS BIGINT) AS n,
               CASE WHEN sum(n) > 0 THEN
                 sum(n * CASE WHEN p + q > 0 THEN (p - q) / (p + q) ELSE 0 END) / sum(n) END::DOUBLE AS sentiment
        FROM hits GROUP BY 1)
SELECT own.hour, own.n, own.sentiment, sent.sentiment AS log_sentiment,
       own.sentiment - sent.sentiment AS difference
FROM own LEFT JOIN sent ON sent.hour = own.hour
"""


def stream_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trends stream over the tweets and report each hour from the files it wrote.

    An hour's row covers the window that ends with it: its text count, the
    count-weighted score of its top texts, and its first ten keywords and hashtags.
    """
    root = run_trends(spark, data_dir, "stream_rollup_report")
    valid, _ = split_snapshot_lines(read_snapshot_lines(spark, f"{root}/trends"))
    # Keys that differ only in their line breaks are one key in the files.
    hours = (valid.groupBy(F.col("window_end").alias("hour"), "kind", "key")
             .agg(F.sum("n").cast("bigint").alias("n")))
    volume = hours.groupBy("hour").agg(
        F.sum(F.when(F.col("kind") == "tweets", F.col("n")).otherwise(0)).cast("bigint").alias("tweets"))
    sentiment = hourly_sentiment_of(read_top_texts(spark, root)).select("hour", "sentiment")
    return (_add_lists(volume.join(sentiment, "hour", "left"), key_lists(hours))
            .select("hour", "tweets", "sentiment", "keywords", "hashtags"))


# -- the whole rollup job --------------------------------------------------

SUMMARY_SCHEMA = StructType([StructField("report", StringType()), StructField("rows", LongType())])


def rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every rollup over the stream's files and save each report as a table.

    Snapshot lines and the driver log are parsed once and kept for the
    reports; each report is written under the job folder. Returns one row
    per report with the number of rows written.
    """
    lines, report, words = tables(spark, data_dir, "snapshot_lines", "report_lines",
                                  "sentiment_words")
    lex = Lexicon.from_table(words)
    out = job_dir(spark, "rollup_report")
    valid, quarantine = split_snapshot_lines(lines)
    valid = valid.persist()
    hours = snapshot_hours(valid).persist()
    log = parsed_log(report).persist()
    sentiment = hourly_sentiment_of(log).persist()
    try:
        texts = lex.add_polarity(valid.where(F.col("kind") == "tweets"), "key", "_pol")
        reports = {
            "daily_keywords": top_k_per_group(
                valid.where(F.col("kind") == "keywords")
                .groupBy(F.to_date("window_end").alias("day"), "key")
                .agg(F.sum("n").cast("bigint").alias("n")), ["day"], _key_order(), 10),
            "hourly_volume": hours.where(F.col("kind") == "tweets").groupBy("hour")
            .agg(F.sum("n").cast("bigint").alias("tweets")),
            "hourly_sentiment": sentiment,
            "hourly_polarity": texts.groupBy(F.date_trunc("hour", "window_end").alias("hour"))
            .agg(F.sum("n").cast("bigint").alias("n"),
                 F.try_divide(F.sum(F.col("n") * F.col("_pol")), F.sum("n")).alias("polarity")),
            "peak_hours": peak_hours_of(hours, sentiment),
            "most_positive_hours": extreme_hours_of(hours, sentiment, highest=True),
            "most_negative_hours": extreme_hours_of(hours, sentiment, highest=False),
            "snapshot_quarantine": quarantine,
        }
        counts = []
        for name, df in reports.items():
            df.write.mode("errorifexists").parquet(f"{out}/{name}")
            counts.append((name, spark.read.parquet(f"{out}/{name}").count()))
    finally:
        for df in (valid, hours, log, sentiment):
            df.unpersist()
    return spark.createDataFrame(counts, SUMMARY_SCHEMA)
