"""Sentiment jobs: lexicon scores of posts and tweets, targeted scores, timelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from trendloom.functions import text as T
from trendloom.functions.lexicon import Lexicon, score_from_counts
from trendloom.functions.time import utc_month
from trendloom.operators.mentions import (
    candidate_names, entity_year_grid, in_community, tag_mentions, with_post_time,
)
from trendloom.operators.ranking import slice_rows
from trendloom.plans.common import TARGET, YEARS, export_csv, job_dir, tables
from trendloom.plans.posts import politics_mentions
from trendloom.session import checkpointed

# DuckDB helpers: the lexicon as two lists and the score of a text.
_LEX_SQL = """lex AS (
  SELECT list(word) FILTER (WHERE polarity = 1) AS pos,
         list(word) FILTER (WHERE polarity = -1) AS neg FROM sentiment_words)"""


def _p_sql(t: str) -> str:
    return (f"coalesce(len(list_filter(regexp_extract_all(lower({t}), '[a-z0-9]+'), "
            f"lambda x: list_contains(lex.pos, x))), 0)")


def _n_sql(t: str) -> str:
    return (f"coalesce(len(list_filter(regexp_extract_all(lower({t}), '[a-z0-9]+'), "
            f"lambda x: list_contains(lex.neg, x))), 0)")


def _score_sql(t: str) -> str:
    p, n = _p_sql(t), _n_sql(t)
    return f"(CASE WHEN {p} + {n} > 0 THEN ({p} - {n}) / ({p} + {n}) ELSE 0.0 END)::DOUBLE"


_SECS = ("CASE WHEN regexp_full_match(created_utc, '[0-9]+') "
         "THEN TRY_CAST(created_utc AS BIGINT) END")


def target_sentences(text, target: str) -> Column:
    """The text's sentences (split at . ! ? and line breaks) naming the target, joined.

    Null when no sentence contains the target as a lower-cased substring.
    """
    pieces = F.split(F.col(text) if isinstance(text, str) else text, r"[.!?\r\n]")
    hits = F.filter(pieces, lambda s: F.lower(s).contains(target.lower()))
    return F.when(F.size(hits) > 0, F.array_join(hits, " "))


def polarity_type(score: Column) -> Column:
    return (F.when(score > 0, F.lit("positive")).when(score < 0, F.lit("negative"))
            .when(score.isNotNull(), F.lit("neutral")))


def post_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-text lexicon score of every post row."""
    posts, words = tables(spark, data_dir, "posts", "sentiment_words")
    lex = Lexicon.from_table(words)
    counted = lex.add_counts(posts.select("post_id", "body"), "body")
    return counted.select("post_id", "positive", "negative",
                          score_from_counts(F.col("positive"), F.col("negative")).alias("score"))


POST_SENTIMENT_SCORES_SQL = f"""
WITH {_LEX_SQL}
SELECT post_id, CAST({_p_sql('body')} AS INTEGER) AS positive,
       CAST({_n_sql('body')} AS INTEGER) AS negative, {_score_sql('body')} AS score
FROM posts, lex
"""


def targeted_sentiment(spark: SparkSession, data_dir: str, target: str = TARGET) -> DataFrame:
    """Score of each politics post toward the target, from its sentences naming it."""
    posts, words = tables(spark, data_dir, "posts", "sentiment_words")
    lex = Lexicon.from_table(words)
    picked = (posts.where(in_community("politics"))
              .select("post_id", target_sentences("body", target).alias("_t")))
    scored = (lex.add_score(picked, "_t", "_s")
              .withColumn("score", F.when(F.col("_t").isNotNull(), F.col("_s"))))
    return scored.select("post_id", polarity_type(F.col("score")).alias("type"), "score")


def _target_sql(t: str, target: str) -> str:
    return (f"CASE WHEN len(list_filter(regexp_split_to_array({t}, '[.!?\\r\\n]'), "
            f"lambda s: strpos(lower(s), '{target}') > 0)) > 0 THEN array_to_string(list_filter("
            f"regexp_split_to_array({t}, '[.!?\\r\\n]'), lambda s: strpos(lower(s), '{target}') > 0),"
            f" ' ') END")


TARGETED_SENTIMENT_SQL = f"""
WITH {_LEX_SQL},
t AS (SELECT post_id, {_target_sql('body', 'vale')} AS tt
      FROM posts WHERE subreddit = 'politics'),
s AS (SELECT post_id, CASE WHEN tt IS NOT NULL THEN {_score_sql('tt')} END AS score FROM t, lex)
SELECT post_id, CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative'
                     WHEN score IS NOT NULL THEN 'neutral' END AS type, score
FROM s
"""


def timeline(posts: DataFrame, lex: Lexicon, terms=("rowan", "vale")) -> DataFrame:
    kept = with_post_time(posts.where(F.coalesce(T.contains_all("body", terms), F.lit(False)))
                          .select("post_id", "body", "created_utc"))
    rows = (kept.where(F.col("ts").isNotNull())
            .select("post_id", F.col("created").alias("created_utc"), "ts", "body"))
    return lex.add_score(rows, F.lower(F.col("body")), "score")


def sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-ordered scores of posts naming the lead candidate.

    Saves (ts, body, score) and (ts, score), each ordered by time then
    post_id, and returns the scored rows.
    """
    posts, words = tables(spark, data_dir, "posts", "sentiment_words")
    # Kept, so that both tables and the result come from one pass over the posts.
    scored = checkpointed(timeline(posts, Lexicon.from_table(words)))
    out = job_dir(spark, "sentiment_timeline")
    ordered = scored.orderBy("ts", "post_id")
    ordered.select("ts", "body", "score").write.mode("errorifexists").parquet(f"{out}/with_body")
    ordered.select("ts", "score").write.mode("errorifexists").parquet(f"{out}/scores")
    return scored


SENTIMENT_TIMELINE_SQL = f"""
WITH {_LEX_SQL}
SELECT post_id, {_SECS} AS created_utc, make_timestamp(({_SECS}) * 1000000) AS ts, body,
       {_score_sql('lower(body)')} AS score
FROM posts, lex
WHERE strpos(lower(body), 'rowan') > 0 AND strpos(lower(body), 'vale') > 0
  AND ({_SECS}) IS NOT NULL
"""


def candidate_yearly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lexicon score per candidate and year over politics posts naming them."""
    posts, candidates, words = tables(spark, data_dir, "posts", "candidates", "sentiment_words")
    lex = Lexicon.from_table(words)
    tagged = politics_mentions(posts, candidates)
    rows = (tagged.where(F.col("ts").isNotNull())
            .select("candidate", F.year("ts").alias("year"), "body")
            .where(F.col("year").between(*YEARS)))
    per = (lex.add_score(rows, "body")
           .groupBy("candidate", "year")
           .agg(F.count(F.lit(1)).alias("posts"), F.avg("score").alias("mean_score")))
    grid = entity_year_grid(candidates, *YEARS)
    return grid.join(per, ["candidate", "year"], "left").select(
        "candidate", F.col("year").cast("int"),
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        F.col("mean_score").cast("double"))


CANDIDATE_YEARLY_SENTIMENT_SQL = f"""
WITH {_LEX_SQL},
hits AS (
  SELECT c.full_name AS candidate,
         CAST(year(make_timestamp(({_SECS}) * 1000000)) AS INTEGER) AS year,
         {_score_sql('p.body')} AS score
  FROM posts p JOIN (SELECT DISTINCT full_name FROM candidates) c
    ON strpos(p.body, c.full_name) > 0, lex
  WHERE p.subreddit = 'politics' AND ({_SECS}) IS NOT NULL
), grid AS (
  SELECT c.full_name AS candidate, CAST(r.y AS INTEGER) AS year
  FROM (SELECT DISTINCT full_name FROM candidates) c, range(2007, 2016) r(y)
)
SELECT g.candidate, g.year, CAST(count(h.score) AS BIGINT) AS posts,
       avg(h.score)::DOUBLE AS mean_score
FROM grid g LEFT JOIN hits h ON h.candidate = g.candidate AND h.year = g.year
GROUP BY g.candidate, g.year
"""


TRAINING_SCHEMA = StructType([StructField("post_id", LongType()),
                              StructField("label", IntegerType()),
                              StructField("text", StringType())])


def training_set(posts: DataFrame, lex: Lexicon, target: str = TARGET, offset: int = 100,
                 n: int = 500) -> DataFrame:
    """Label a slice of the posts naming the target by targeted sentiment.

    The slice is rows offset+1..offset+n in post_id order; a top-k sort with
    an offset, so only offset+n rows per task reach the final merge.
    """
    naming = posts.where(F.coalesce(F.lower("body").contains(target.lower()), F.lit(False)))
    sliced = slice_rows(naming.select("post_id", "body"), ["post_id"], offset, n)
    scored = lex.add_score(sliced, target_sentences("body", target), "_score")
    score = F.col("_score")
    label = F.when(score > 0, F.lit(1)).when(score < 0, F.lit(0))
    return (scored.select("post_id", label.alias("label"), F.col("body").alias("text"))
            .where(F.col("label").isNotNull()))


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """A labelled training set from a slice of posts naming the target, as CSV."""
    posts, words = tables(spark, data_dir, "posts", "sentiment_words")
    labelled = training_set(posts, Lexicon.from_table(words))
    return export_csv(labelled, job_dir(spark, "build_training_set") + "/training.csv",
                      TRAINING_SCHEMA)


BUILD_TRAINING_SET_SQL = f"""
WITH {_LEX_SQL},
sl AS (SELECT post_id, body FROM posts WHERE strpos(lower(body), 'vale') > 0
       ORDER BY post_id LIMIT 500 OFFSET 100),
t AS (SELECT post_id, body, {_target_sql('body', 'vale')} AS tt FROM sl),
s AS (SELECT post_id, body, CASE WHEN tt IS NOT NULL THEN {_score_sql('tt')} ELSE 0 END AS score
      FROM t, lex)
SELECT post_id, CASE WHEN score > 0 THEN 1 ELSE 0 END::INTEGER AS label, body AS text
FROM s WHERE score <> 0
"""


def tweet_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-way polarity of every distinct lower-cased tweet text.

    Texts are de-duplicated first (a hash aggregate with map-side partial
    de-duplication), so each distinct text is scored once.
    """
    tweets, words = tables(spark, data_dir, "tweets", "sentiment_words")
    lex = Lexicon.from_table(words)
    texts = tweets.select(F.lower("text").alias("text")).distinct()
    return lex.add_polarity(texts, "text")


TWEET_POLARITY_SQL = f"""
WITH {_LEX_SQL},
t AS (SELECT DISTINCT lower(text) AS text FROM tweets)
SELECT text, CAST(sign({_p_sql('text')} - {_n_sql('text')}) AS INTEGER) AS polarity
FROM t, lex
"""


def candidate_daily_tweet_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count and mean lexicon score of tweets naming each candidate."""
    tweets, candidates, words = tables(spark, data_dir, "tweets", "candidates", "sentiment_words")
    lex = Lexicon.from_table(words)
    names = candidate_names(candidates)
    tagged = tag_mentions(tweets.select("ts", "text"), names, text_col="text", ignore_case=True)
    rows = tagged.select("candidate", F.to_date("ts").alias("day"), "text")
    return (lex.add_score(rows, "text")
            .groupBy("candidate", "day")
            .agg(F.count(F.lit(1)).alias("tweets"), F.avg("score").cast("double")
                 .alias("mean_score")))


CANDIDATE_DAILY_TWEET_SENTIMENT_SQL = f"""
WITH {_LEX_SQL}
SELECT c.full_name AS candidate, CAST(t.ts AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS tweets, avg({_score_sql('t.text')})::DOUBLE AS mean_score
FROM tweets t JOIN (SELECT DISTINCT full_name FROM candidates) c
  ON strpos(lower(t.text), lower(c.full_name)) > 0, lex
GROUP BY 1, 2
"""


def cross_source_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mentions, mean sentiment and running total of each candidate over posts and tweets.

    Politics posts name a candidate as written, tweets in any case.
    """
    posts, tweets, candidates, words = tables(spark, data_dir, "posts", "tweets", "candidates", "sentiment_words")
    names = candidate_names(candidates)
    timed = with_post_time(posts.where(in_community())).where(F.year("ts").between(*YEARS))
    comments = tag_mentions(timed.select("ts", F.col("body").alias("text")), names, "text")
    tagged = tag_mentions(tweets.select("ts", "text"), names, "text", ignore_case=True)
    both = comments.withColumn("tweet", F.lit(False)).union(tagged.withColumn("tweet", F.lit(True)))
    monthly = (Lexicon.from_table(words).add_score(both, "text")
               .groupBy("candidate", utc_month("ts").alias("month"))
               .agg(F.count_if(~F.col("tweet")).alias("posts"), F.count_if("tweet").alias("tweets"),
                    F.avg("score").alias("mean_score")))
    so_far = Window.partitionBy("candidate").orderBy("month")
    return monthly.withColumn("total_mentions", F.sum(F.col("posts") + F.col("tweets")).over(so_far))


CROSS_SOURCE_SENTIMENT_SQL = f"""
WITH {_LEX_SQL},
c AS (SELECT DISTINCT full_name AS candidate FROM candidates),
timed AS (SELECT body, make_timestamp(least({_SECS}, 253402300799) * 1000000) AS moment FROM posts
          WHERE subreddit = 'politics'),
both_ AS (
  SELECT candidate, moment, body AS text, 1 AS post FROM timed JOIN c ON strpos(body, candidate) > 0
  WHERE year(moment) BETWEEN 2007 AND 2015
  UNION ALL
  SELECT candidate, make_timestamp(epoch_us(ts)), text, 0 FROM tweets
  JOIN c ON strpos(lower(text), lower(candidate)) > 0),
m AS (SELECT candidate, CAST(date_trunc('month', moment) AS DATE) AS month, CAST(sum(post) AS BIGINT) AS posts,
             CAST(sum(1 - post) AS BIGINT) AS tweets, avg({_score_sql('text')}) AS mean_score
      FROM both_, lex GROUP BY 1, 2)
SELECT *, CAST(sum(posts + tweets) OVER (PARTITION BY candidate ORDER BY month) AS BIGINT) AS total_mentions FROM m
"""
