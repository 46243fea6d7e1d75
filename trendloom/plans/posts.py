"""Batch jobs over the forum comment dumps: volumes, mentions, communities, audits."""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from trendloom.functions import text as T
from trendloom.functions.time import epoch_seconds, utc_month
from trendloom.operators.mentions import (
    candidate_names, entity_year_grid, fill_grid, in_community, tag_mentions,
    with_post_time,
)
from trendloom.operators.ranking import top_k
from trendloom.plans.common import LEAD_PHRASE, LEAD_TERMS, YEARS, export_csv, job_dir, tables
from trendloom.session import checkpointed, use_utc
from trendloom.sources.dumps import file_month, read_dumps
from trendloom.streaming.sources import ensure_table

# DuckDB helper: a post's time in epoch seconds, null unless created_utc is
# ASCII digits only.
_SECS = ("CASE WHEN regexp_full_match(created_utc, '[0-9]+') "
         "THEN TRY_CAST(created_utc AS BIGINT) END")
_TS = f"make_timestamp(({_SECS}) * 1000000)"


def politics_mentions(posts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Politics rows tagged with each candidate they name, with their time."""
    names = candidate_names(candidates)
    politics = posts.where(in_community("politics")).select("post_id", "author", "body",
                                                             "created_utc")
    return with_post_time(tag_mentions(politics, names))


# -- yearly volume ---------------------------------------------------------

VOLUME_SCHEMA = StructType([StructField("candidate", StringType()),
                            StructField("year", IntegerType()),
                            StructField("posts", LongType())])


def yearly_volume(posts: DataFrame, candidates: DataFrame, first_year: int = YEARS[0],
                  last_year: int = YEARS[1]) -> DataFrame:
    """Politics posts naming each candidate per UTC year, zero-filled.

    One scan of the posts: filter, tag, aggregate per (candidate, year) with
    a map-side partial aggregate, then fill the small grid of every pair.
    """
    tagged = politics_mentions(posts, candidates)
    counts = (tagged.where(F.col("ts").isNotNull())
              .withColumn("year", F.year("ts"))
              .where(F.col("year").between(first_year, last_year))
              .groupBy("candidate", "year").agg(F.count(F.lit(1)).alias("posts")))
    grid = entity_year_grid(candidates, first_year, last_year)
    return fill_grid(counts, grid, ["candidate", "year"], ["posts"])


def candidate_yearly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report: yearly politics volume per candidate, exported as CSV."""
    posts, candidates = tables(spark, data_dir, "posts", "candidates")
    volume = yearly_volume(posts, candidates)
    return export_csv(volume, job_dir(spark, "candidate_yearly_volume") + "/volume.csv",
                      VOLUME_SCHEMA, order=["year", "candidate"])


CANDIDATE_YEARLY_VOLUME_SQL = f"""
WITH hits AS (
  SELECT c.full_name AS candidate, CAST(year({_TS}) AS INTEGER) AS year
  FROM posts p JOIN (SELECT DISTINCT full_name FROM candidates) c
    ON strpos(p.body, c.full_name) > 0
  WHERE p.subreddit = 'politics' AND ({_SECS}) IS NOT NULL
), grid AS (
  SELECT c.full_name AS candidate, CAST(r.y AS INTEGER) AS year
  FROM (SELECT DISTINCT full_name FROM candidates) c, range(2007, 2016) r(y)
)
SELECT g.candidate, g.year, CAST(count(h.candidate) AS BIGINT) AS posts
FROM grid g LEFT JOIN hits h ON h.candidate = g.candidate AND h.year = g.year
GROUP BY g.candidate, g.year
"""


# -- mention totals, tags and shares --------------------------------------

def candidate_mention_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Politics posts naming each candidate over all time, 0 for none."""
    posts, candidates = tables(spark, data_dir, "posts", "candidates")
    names = candidate_names(candidates)
    counts = (tag_mentions(posts.where(in_community("politics")).select("body"), names)
              .groupBy("candidate").agg(F.count(F.lit(1)).alias("posts")))
    grid = candidates.select(F.col("full_name").alias("candidate")).distinct()
    return fill_grid(counts, grid, ["candidate"], ["posts"])


CANDIDATE_MENTION_TOTALS_SQL = """
SELECT c.full_name AS candidate,
       CAST(count(p.body) AS BIGINT) AS posts
FROM (SELECT DISTINCT full_name FROM candidates) c
LEFT JOIN (SELECT body FROM posts WHERE subreddit = 'politics') p
  ON strpos(p.body, c.full_name) > 0
GROUP BY c.full_name
"""


def candidate_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post row and candidate it names, in any community."""
    posts, candidates = tables(spark, data_dir, "posts", "candidates")
    names = candidate_names(candidates)
    tagged = with_post_time(tag_mentions(posts.select("post_id", "subreddit", "body",
                                                      "created_utc"), names))
    return tagged.select("post_id", "subreddit", "candidate", "ts")


CANDIDATE_MENTIONS_SQL = f"""
SELECT p.post_id, p.subreddit, c.full_name AS candidate, {_TS} AS ts
FROM posts p JOIN (SELECT DISTINCT full_name FROM candidates) c
  ON strpos(p.body, c.full_name) > 0
"""


def candidate_mention_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of politics posts naming each candidate, in one aggregate pass.

    One scan computes the politics total and one conditional count per
    candidate; the single result row is then unpivoted into one row each.
    """
    posts, candidates = tables(spark, data_dir, "posts", "candidates")
    names = candidate_names(candidates)
    politics = posts.where(in_community("politics")).select("body")
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count_if(F.col("body").contains(n)).alias(f"c{i}") for i, n in enumerate(names)]
    one_row = politics.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(n).alias("candidate"), F.col(f"c{i}").alias("posts"))
                      for i, n in enumerate(names)]) if names else \
        F.array().cast("array<struct<candidate:string,posts:bigint>>")
    out = one_row.select("total", F.inline(pairs))
    return out.select(
        "candidate", F.col("posts").cast("bigint").alias("posts"),
        F.col("total").cast("bigint").alias("total"),
        F.when(F.col("total") > 0, 100.0 * F.col("posts") / F.col("total"))
        .cast("double").alias("share_pct"))


CANDIDATE_MENTION_SHARE_SQL = """
WITH p AS (SELECT body FROM posts WHERE subreddit = 'politics'),
t AS (SELECT count(*) AS total FROM p)
SELECT c.full_name AS candidate,
       CAST((SELECT count(*) FROM p WHERE strpos(p.body, c.full_name) > 0) AS BIGINT) AS posts,
       CAST(t.total AS BIGINT) AS total,
       CASE WHEN t.total > 0 THEN 100.0 * (SELECT count(*) FROM p
            WHERE strpos(p.body, c.full_name) > 0) / t.total END AS share_pct
FROM (SELECT DISTINCT full_name FROM candidates) c, t
"""


# -- distinct authors ------------------------------------------------------

def _is_user(col: str = "author"):
    return F.col(col).isNotNull() & (F.col(col) != "[deleted]")


def _yearly_authors(spark: SparkSession, data_dir: str, approx: bool) -> DataFrame:
    posts, candidates = tables(spark, data_dir, "posts", "candidates")
    tagged = politics_mentions(posts, candidates)
    users = (tagged.where(F.col("ts").isNotNull() & _is_user())
             .withColumn("year", F.year("ts"))
             .where(F.col("year").between(*YEARS)))
    if approx:
        # HyperLogLog++ at 1% relative standard deviation keeps each estimate
        # well inside 5%; small groups are counted exactly by its sparse mode.
        agg = F.approx_count_distinct("author", rsd=0.01)
    else:
        agg = F.count_distinct("author")
    counts = users.groupBy("candidate", "year").agg(agg.alias("authors"))
    grid = entity_year_grid(candidates, *YEARS)
    return fill_grid(counts, grid, ["candidate", "year"], ["authors"])


def candidate_yearly_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users writing politics posts that name each candidate, per year."""
    return _yearly_authors(spark, data_dir, approx=False)


def candidate_yearly_authors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per candidate and year, for cheap dashboards."""
    return _yearly_authors(spark, data_dir, approx=True)


CANDIDATE_YEARLY_AUTHORS_SQL = f"""
WITH hits AS (
  SELECT c.full_name AS candidate, CAST(year({_TS}) AS INTEGER) AS year, p.author
  FROM posts p JOIN (SELECT DISTINCT full_name FROM candidates) c
    ON strpos(p.body, c.full_name) > 0
  WHERE p.subreddit = 'politics' AND ({_SECS}) IS NOT NULL
    AND p.author IS NOT NULL AND p.author <> '[deleted]'
), grid AS (
  SELECT c.full_name AS candidate, CAST(r.y AS INTEGER) AS year
  FROM (SELECT DISTINCT full_name FROM candidates) c, range(2007, 2016) r(y)
)
SELECT g.candidate, g.year, CAST(count(DISTINCT h.author) AS BIGINT) AS authors
FROM grid g LEFT JOIN hits h ON h.candidate = g.candidate AND h.year = g.year
GROUP BY g.candidate, g.year
"""


# -- monthly growth --------------------------------------------------------

def monthly_growth(posts: DataFrame, community: str = "politics") -> DataFrame:
    """Posts per UTC month of a community with month-over-month growth.

    Months come from the post's time. The month spine runs from the first
    to the last month with a post, so empty months show as 0. The spine and
    the lag run over one row per month, a size set by the time span alone.
    """
    timed = (with_post_time(posts.where(in_community(community)).select("created_utc"))
             .where(F.col("ts").isNotNull()).select(utc_month("ts").alias("month")))
    monthly = timed.groupBy("month").agg(F.count(F.lit(1)).alias("posts"))
    spine = (monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
             .where(F.col("lo").isNotNull())
             .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    filled = spine.join(monthly, "month", "left").select(
        "month", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"))
    prev = F.lag("posts").over(Window.orderBy("month"))
    return (filled.withColumn("prev_posts", prev)
            .withColumn("growth", F.when(F.col("prev_posts") != 0,
                                         (F.col("posts") - F.col("prev_posts"))
                                         / F.col("prev_posts")).cast("double")))


def subreddit_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month volume growth of the politics community."""
    (posts,) = tables(spark, data_dir, "posts")
    return monthly_growth(posts)


SUBREDDIT_MONTHLY_GROWTH_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', {_TS}) AS DATE) AS month, count(*) AS posts
  FROM posts WHERE subreddit = 'politics' AND ({_SECS}) IS NOT NULL GROUP BY 1
), spine AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM m
), f AS (
  SELECT s.month, CAST(coalesce(m.posts, 0) AS BIGINT) AS posts
  FROM spine s LEFT JOIN m ON m.month = s.month
)
SELECT month, posts, lag(posts) OVER (ORDER BY month) AS prev_posts,
       CASE WHEN lag(posts) OVER (ORDER BY month) <> 0
            THEN (posts - lag(posts) OVER (ORDER BY month)) / lag(posts) OVER (ORDER BY month)
       END::DOUBLE AS growth
FROM f
"""


# -- politics subset export ------------------------------------------------

SUBSET_SCHEMA = StructType([StructField("post_id", LongType()),
                            StructField("author", StringType()),
                            StructField("body", StringType()),
                            StructField("created_utc", LongType()),
                            StructField("year", IntegerType())])


def write_politics_subset(posts: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the politics rows partitioned by year, with a numeric time.

    Files hold separate stretches of time, sorted, with the time as a bigint: a filter on
    created_utc skips files and row groups by their Parquet statistics. Untimed rows land in
    the null-year partition. ``read_politics_subset`` reads a period back.
    """
    subset = (posts.where(in_community("politics"))
              .select("post_id", "author", "body",
                      epoch_seconds("created_utc").alias("created_utc"))
              .withColumn("year", F.year(F.timestamp_seconds("created_utc"))))
    (subset.repartitionByRange("year", "created_utc").sortWithinPartitions("year", "created_utc")
     .write.mode(mode).partitionBy("year").parquet(path))
    return read_politics_subset(posts.sparkSession, path)


def read_politics_subset(spark: SparkSession, path: str, start: datetime | None = None,
                         end: datetime | None = None) -> DataFrame:
    """The exported politics rows, or those with start <= time < end (UTC where no zone is given).

    Only the years of the period are listed, and only files and row groups that reach into it are read.
    """
    rows = spark.read.schema(SUBSET_SCHEMA).parquet(path)
    if start is not None:
        start = _as_utc(start)
        rows = rows.where((F.col("year") >= start.year) & (F.col("created_utc") >= math.ceil(start.timestamp())))
    if end is not None:
        end = _as_utc(end)
        rows = rows.where((F.col("year") <= end.year) & (F.col("created_utc") < math.ceil(end.timestamp())))
    return rows


def _as_utc(moment: datetime) -> datetime:
    return moment.astimezone(timezone.utc) if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def politics_subset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the politics subset once for reuse by later jobs."""
    (posts,) = tables(spark, data_dir, "posts")
    return write_politics_subset(posts, job_dir(spark, "politics_subset") + "/politics")


POLITICS_SUBSET_EXPORT_SQL = f"""
SELECT post_id, author, body, {_SECS} AS created_utc, CAST(year({_TS}) AS INTEGER) AS year
FROM posts WHERE subreddit = 'politics'
"""


# -- communities -----------------------------------------------------------

def community_ranking(posts: DataFrame, k: int = 100) -> DataFrame:
    counts = posts.groupBy("subreddit").agg(F.count(F.lit(1)).alias("posts"))
    ranked = top_k(counts, [F.desc("posts"), F.asc("subreddit")], k)
    return ranked.select(F.col("rank").cast("int"), "subreddit", "posts")


def top_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 communities with the most rows."""
    (posts,) = tables(spark, data_dir, "posts")
    return community_ranking(posts.select("subreddit"))


TOP_COMMUNITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, subreddit) AS INTEGER) AS rank,
       subreddit, CAST(count(*) AS BIGINT) AS posts
FROM posts GROUP BY subreddit
ORDER BY posts DESC, subreddit LIMIT 100
"""


def about_lead(body: str = "body", subreddit: str = "subreddit"):
    """Body names both lead terms, or the community name contains either."""
    body_hit = F.coalesce(T.contains_all(body, LEAD_TERMS), F.lit(False))
    sub_hit = F.coalesce(T.contains_any(subreddit, LEAD_TERMS), F.lit(False))
    return body_hit | sub_hit


def topic_top_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 communities with the most rows about the lead candidate."""
    (posts,) = tables(spark, data_dir, "posts")
    return community_ranking(posts.where(about_lead()).select("subreddit"))


_ABOUT_SQL = ("((strpos(lower(body), 'rowan') > 0 AND strpos(lower(body), 'vale') > 0) "
              "OR strpos(lower(subreddit), 'rowan') > 0 OR strpos(lower(subreddit), 'vale') > 0)")

TOPIC_TOP_COMMUNITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, subreddit) AS INTEGER) AS rank,
       subreddit, CAST(count(*) AS BIGINT) AS posts
FROM posts WHERE coalesce({_ABOUT_SQL}, false) GROUP BY subreddit
ORDER BY posts DESC, subreddit LIMIT 100
"""


# -- distinct counts -------------------------------------------------------

def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct communities, users and a-z0-9 words over the whole dump.

    Each count is its own aggregate so no Expand multiplies the rows; the
    three one-row results are joined on a constant key.
    """
    (posts,) = tables(spark, data_dir, "posts")
    key = F.lit(1).alias("k")
    subs = posts.agg(F.count_distinct("subreddit").alias("subreddits")).select(key, "*")
    users = (posts.where(_is_user()).agg(F.count_distinct("author").alias("authors"))
             .select(key, "*"))
    words = (posts.select(F.explode(T.alnum_words("body")).alias("w"))
             .agg(F.count_distinct("w").alias("words")).select(key, "*"))
    return subs.join(users, "k").join(words, "k").select(
        F.col("subreddits").cast("bigint"), F.col("authors").cast("bigint"),
        F.col("words").cast("bigint"))


DISTINCT_COUNTS_SQL = """
SELECT (SELECT CAST(count(DISTINCT subreddit) AS BIGINT) FROM posts) AS subreddits,
       (SELECT CAST(count(DISTINCT author) AS BIGINT) FROM posts
         WHERE author IS NOT NULL AND author <> '[deleted]') AS authors,
       (SELECT CAST(count(DISTINCT w) AS BIGINT) FROM
          (SELECT unnest(regexp_extract_all(lower(body), '[a-z0-9]+')) AS w FROM posts)) AS words
"""


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct a-z0-9 words per UTC year of timed rows."""
    (posts,) = tables(spark, data_dir, "posts")
    timed = (with_post_time(posts.select("body", "created_utc"))
             .where(F.col("ts").isNotNull()))
    words = timed.select(F.year("ts").alias("year"), F.explode(T.alnum_words("body")).alias("w"))
    per_year = words.groupBy("year").agg(F.approx_count_distinct("w", rsd=0.01).alias("words"))
    # Years whose timed rows hold no word at all still get a row (with 0).
    years = timed.select(F.year("ts").alias("year")).distinct()
    return fill_grid(per_year, years, ["year"], ["words"]).select(
        F.col("year").cast("int"), "words")


# -- filters ---------------------------------------------------------------

def filter_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by each post filter, all counted in one pass over the posts."""
    (posts,) = tables(spark, data_dir, "posts")
    timed = with_post_time(posts.select("subreddit", "body", "created_utc"))
    all_terms = F.coalesce(T.contains_all("body", LEAD_TERMS), F.lit(False))
    filters = {
        "all": F.lit(True),
        "community_exact": in_community("politics"),
        "community_contains": in_community("politics", match="contains"),
        "phrase": F.col("body").contains(LEAD_PHRASE),
        "all_terms": all_terms,
        "about": all_terms | F.coalesce(T.contains_any("subreddit", LEAD_TERMS), F.lit(False)),
        "year_2015": (F.col("ts") >= F.lit("2015-01-01 00:00:00").cast("timestamp"))
        & (F.col("ts") < F.lit("2016-01-01 00:00:00").cast("timestamp")),
    }
    one_row = timed.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(name)
                          for name, c in filters.items()])
    pairs = F.array(*[F.struct(F.lit(name).alias("filter"), F.col(name).alias("posts"))
                      for name in filters])
    return one_row.select(F.inline(pairs)).select(
        "filter", F.col("posts").cast("bigint"))


FILTER_MATCH_COUNTS_SQL = f"""
SELECT f AS filter, CAST(n AS BIGINT) AS posts FROM (
  SELECT count(*) AS "all",
    count(*) FILTER (WHERE subreddit = 'politics') AS community_exact,
    count(*) FILTER (WHERE strpos(subreddit, 'politics') > 0) AS community_contains,
    count(*) FILTER (WHERE strpos(body, 'Rowan Vale') > 0) AS phrase,
    count(*) FILTER (WHERE strpos(lower(body), 'rowan') > 0 AND strpos(lower(body), 'vale') > 0)
      AS all_terms,
    count(*) FILTER (WHERE {_ABOUT_SQL}) AS about,
    count(*) FILTER (WHERE {_TS} >= TIMESTAMP '2015-01-01' AND {_TS} < TIMESTAMP '2016-01-01')
      AS year_2015
  FROM posts
) UNPIVOT (n FOR f IN ("all", community_exact, community_contains, phrase, all_terms, about,
                       year_2015))
"""


# -- dump files ------------------------------------------------------------

def posts_for_months(spark: SparkSession, data_dir: str,
                     months: tuple[str, ...] = ("2012-04", "2012-05")) -> DataFrame:
    """Rows of the chosen months' dump files, tagged with the file's month.

    Selection is by file, so the predicate on source_file reaches the scan.
    """
    (posts,) = tables(spark, data_dir, "posts")
    names = [f"RC_{m}.json" for m in months]
    return (posts.where(F.col("source_file").isin(names))
            .select("post_id", "subreddit", "author", "body", "created_utc",
                    file_month("source_file").alias("month")))


POSTS_FOR_MONTHS_SQL = """
SELECT post_id, subreddit, author, body, created_utc,
       regexp_extract(source_file, 'RC_([0-9]{4}-[0-9]{2})\\.json', 1) AS month
FROM posts WHERE source_file IN ('RC_2012-04.json', 'RC_2012-05.json')
"""


def row_digest(cols: list[str]):
    """SHA-256 of a row's values, with null and empty told apart.

    Repeated-line checks group by this digest instead of the full row, so
    the shuffle carries 32 bytes per row rather than every comment body.
    """
    marked = [F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("n")) for c in cols]
    return F.sha2(F.concat_ws("\u0001", *marked), 256)


def dump_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump file: rows, distinct posts, repeated lines, untimed and late rows.

    Whole rows are first counted per distinct row (keyed by the file and a
    digest of the row, so bodies do not cross the shuffle), then rolled up
    per file; no file's rows meet in one task before the partial aggregate.
    """
    (posts,) = tables(spark, data_dir, "posts")
    cols = ["post_id", "subreddit", "author", "body", "created_utc", "source_file"]
    per_row = (posts.select("source_file", "post_id", "created_utc", row_digest(cols).alias("_d"))
               .groupBy("source_file", "_d", "post_id", "created_utc")
               .agg(F.count(F.lit(1)).alias("copies")))
    ts = F.timestamp_seconds(epoch_seconds("created_utc"))
    other_month = ts.isNotNull() & (F.date_format(ts, "yyyy-MM")
                                    != F.coalesce(file_month("source_file"), F.lit("")))
    return per_row.groupBy("source_file").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count_distinct("post_id").cast("bigint").alias("distinct_posts"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.sum(F.when(ts.isNull(), F.col("copies")).otherwise(0)).cast("bigint")
        .alias("untimed_rows"),
        F.sum(F.when(other_month, F.col("copies")).otherwise(0)).cast("bigint")
        .alias("other_month_rows"))


DUMP_FILE_AUDIT_SQL = f"""
WITH r AS (
  SELECT post_id, subreddit, author, body, created_utc, source_file, count(*) AS copies
  FROM posts GROUP BY ALL
)
SELECT source_file,
  CAST(sum(copies) AS BIGINT) AS rows,
  CAST(count(DISTINCT post_id) AS BIGINT) AS distinct_posts,
  CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
  CAST(sum(CASE WHEN {_TS} IS NULL THEN copies ELSE 0 END) AS BIGINT) AS untimed_rows,
  CAST(sum(CASE WHEN {_TS} IS NOT NULL AND strftime({_TS}, '%Y-%m')
       <> coalesce(regexp_extract(source_file, 'RC_([0-9]{{4}}-[0-9]{{2}})\\.json', 1), '')
       THEN copies ELSE 0 END) AS BIGINT) AS other_month_rows
FROM r GROUP BY source_file
"""


# -- ingest ----------------------------------------------------------------

CLEAN_SCHEMA = StructType([
    StructField("post_id", LongType()), StructField("subreddit", StringType()),
    StructField("author", StringType()), StructField("body", StringType()),
    StructField("source_file", StringType()), StructField("created_utc", LongType()),
    StructField("created_at", TimestampType()), StructField("year", IntegerType()),
    StructField("month", IntegerType())])


def clean_posts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw dump rows into (clean, quarantine).

    Clean rows have a typed time and one row per post_id; rows without a
    valid time go to quarantine with their file and raw value. Of a repeated
    post the copy in the earliest file stays, then the one with the earliest
    time, so a rerun keeps the same one. Copies collapse before the shuffle.
    """
    secs = epoch_seconds("created_utc")
    typed = raw.withColumn("_secs", secs)
    quarantine = (typed.where(F.col("_secs").isNull())
                  .select("source_file", "post_id", F.col("created_utc").alias("raw_created_utc")))
    clean = (typed.where(F.col("_secs").isNotNull())
             .groupBy("post_id").agg(F.min_by(F.struct("subreddit", "author", "body", "source_file", "_secs"), F.struct(
                 "source_file", "_secs", F.xxhash64("subreddit", "author", "body"))).alias("_row"))
             .select("post_id", "_row.*")
             .select("post_id", "subreddit", "author", "body", "source_file",
                     F.col("_secs").alias("created_utc"),
                     F.timestamp_seconds("_secs").alias("created_at"))
             .withColumn("year", F.year("created_at"))
             .withColumn("month", F.month("created_at")))
    return clean, quarantine


QUARANTINE_SCHEMA = StructType([
    StructField("post_id", LongType()), StructField("raw_created_utc", StringType()),
    StructField("source_file", StringType())])


def _replace_files(new: DataFrame, files: DataFrame, path: str, schema: StructType, parts: list[str]) -> None:
    """Write ``new`` into the table at ``path`` in place of all rows of the dump files ``files``.

    Spark replaces the partitions that get rows. A partition of these files that no longer
    gets any is emptied by a marker row without an id, which ``_read`` leaves out.
    """
    old = checkpointed(new.sparkSession.read.schema(schema).parquet(path).select(*parts).distinct()
                       .join(F.broadcast(files), "source_file"))
    (new.unionByName(old, allowMissingColumns=True).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).where("post_id is not null").select(*schema.names)


def read_clean_posts(spark: SparkSession, out: str) -> DataFrame:
    """The clean posts table below ``out``."""
    return _read(spark, f"{out}/posts", CLEAN_SCHEMA)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Rows without a valid time (post_id, raw_created_utc, source_file) of the table below ``out``."""
    return _read(spark, f"{out}/_quarantine", QUARANTINE_SCHEMA)


def write_clean_posts(raw: DataFrame, out: str) -> DataFrame:
    """Add clean posts to the table below ``out``, partitioned by year, month and dump file.

    ``out`` is the job's own table folder. A run replaces all rows of the dump files it
    reads and no others, so files can be loaded together, one by one, again or corrected,
    and late rows never push out those of the month's own file. Posts that another file
    has already brought are left out, whatever their time. Rows without a valid time are
    written beside the table under ``_quarantine``, partitioned by dump file. Read both
    with ``read_clean_posts`` and ``read_quarantine``.
    """
    spark = raw.sparkSession
    clean, quarantine = clean_posts(raw)
    ensure_table(spark, f"{out}/posts", CLEAN_SCHEMA)
    ensure_table(spark, f"{out}/_quarantine", QUARANTINE_SCHEMA)
    # One row per monthly file.
    files = checkpointed(raw.where("source_file is not null").select("source_file").distinct())
    others = checkpointed(read_clean_posts(spark, out).join(F.broadcast(files), "source_file", "left_anti").select("post_id"))
    clean = clean.join(others, "post_id", "left_anti")
    _replace_files(clean.repartition("year", "month", "source_file", F.pmod(F.xxhash64("post_id"), F.lit(16))), files,
                   f"{out}/posts", CLEAN_SCHEMA, ["year", "month", "source_file"])
    _replace_files(quarantine, files, f"{out}/_quarantine", QUARANTINE_SCHEMA, ["source_file"])
    return read_clean_posts(spark, out)


def ingest_monthly_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dumps into the clean posts table partitioned by month."""
    (posts,) = tables(spark, data_dir, "posts")
    return write_clean_posts(posts, job_dir(spark, "ingest_monthly_dumps"))


def post_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each post row, punctuation included."""
    (posts,) = tables(spark, data_dir, "posts")
    return posts.select("post_id", T.n_tokens("body").alias("n_words"))



# -- volume matrix ---------------------------------------------------------

def volume_matrix(volume: DataFrame, candidates: list[str]) -> DataFrame:
    """Year-by-candidate table of yearly volume, one column per candidate.

    The pivot values are given, so Spark needs no extra pass to find them.
    """
    return (volume.groupBy("year").pivot("candidate", candidates).agg(F.sum("posts"))
            .orderBy("year"))


def candidate_volume_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly politics volume as a year-by-candidate table, the chart's layout."""
    posts, candidates = tables(spark, data_dir, "posts", "candidates")
    names = candidate_names(candidates)
    return volume_matrix(yearly_volume(posts, candidates), names)


def ingest_json_dumps(spark: SparkSession, paths, out: str, mode: str = "QUARANTINE"
                      ) -> DataFrame:
    """Load raw JSON-lines dumps into the clean posts table below ``out``.

    ``mode='FAILFAST'`` stops at the first malformed line; ``'QUARANTINE'``
    writes malformed lines with their file to ``out/_malformed`` and goes on.
    Untimed rows go to ``out/_quarantine`` as in ``write_clean_posts``.
    """
    use_utc(spark)
    raw, malformed = read_dumps(spark, paths, mode)
    clean = write_clean_posts(raw, out)
    if malformed is not None:
        (malformed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_file").parquet(f"{out}/_malformed"))
    return clean


def monthly_volume(posts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Politics posts naming each candidate per UTC month, zero-filled.

    The months run from the first to the last month holding a timed politics
    row. The span is two dates read from a one-row aggregate; the grid of
    candidates and months is built by exploding a month sequence.
    """
    timed = (with_post_time(posts.where(in_community("politics")).select("body", "created_utc"))
             .where(F.col("ts").isNotNull()).withColumn("month", utc_month("ts")))
    span = timed.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).first()
    names = candidate_names(candidates)
    counts = (tag_mentions(timed.select("body", "month"), names)
              .groupBy("candidate", "month").agg(F.count(F.lit(1)).alias("posts")))
    if span is None or span["lo"] is None:
        return counts.select("candidate", "month", F.col("posts").cast("bigint"))
    months = F.sequence(F.lit(span["lo"]), F.lit(span["hi"]), F.expr("INTERVAL 1 MONTH"))
    grid = (candidates.select(F.col("full_name").alias("candidate"))
            .where(F.col("candidate").isNotNull()).distinct()
            .select("candidate", F.explode(months).alias("month")))
    return fill_grid(counts, grid, ["candidate", "month"], ["posts"])


def candidate_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly politics volume per candidate, for finer trend charts than years."""
    posts, candidates = tables(spark, data_dir, "posts", "candidates")
    return monthly_volume(posts, candidates)


CANDIDATE_MONTHLY_VOLUME_SQL = f"""
WITH timed AS (
  SELECT body, CAST(date_trunc('month', {_TS}) AS DATE) AS month
  FROM posts WHERE subreddit = 'politics' AND ({_SECS}) IS NOT NULL
), months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM timed
), grid AS (
  SELECT c.full_name AS candidate, m.month
  FROM (SELECT DISTINCT full_name FROM candidates) c, months m
), hits AS (
  SELECT c.full_name AS candidate, t.month FROM timed t
  JOIN (SELECT DISTINCT full_name FROM candidates) c ON strpos(t.body, c.full_name) > 0
)
SELECT g.candidate, g.month, CAST(count(h.candidate) AS BIGINT) AS posts
FROM grid g LEFT JOIN hits h ON h.candidate = g.candidate AND h.month = g.month
GROUP BY g.candidate, g.month
"""
