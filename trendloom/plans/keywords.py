"""Keyword reports: top words of communities, candidates and years."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from trendloom.operators.keywords import (
    alnum_tokens, count_words, keyword_tokens, loose_tokens, stopwords, stopword_set as _stopset,
)
from trendloom.operators.mentions import in_community, in_period, with_post_time
from trendloom.operators.ranking import top_k, top_k_per_group
from trendloom.plans.common import SEARCH_TERMS, export_csv, job_dir, tables
from trendloom.plans.posts import about_lead, politics_mentions
from trendloom.session import checkpointed



def word_order():
    """Count descending, then word ascending by code point."""
    return [F.desc("n"), F.asc("word")]

# DuckDB helpers mirroring the Spark tokenizers.
_STOP_SQL = """stop AS (
  SELECT DISTINCT lower(w) AS word FROM (
    SELECT unnest(regexp_extract_all(line, '[^\\s]+')) AS w FROM stopword_lines))"""
_TOKENS_SQL = ("regexp_extract_all(regexp_replace({t}, '(?i)(n''t)\\b', ' \\1', 'g'), "
               "'(?i)n''t\\b|''(?:s|re|ve|ll|d|m)\\b|[\\p{{L}}\\p{{N}}]+(?:[-./][\\p{{L}}\\p{{N}}]+)*|\\S')")


def stopword_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop-word set of the stop-word file plus the search terms."""
    (lines,) = tables(spark, data_dir, "stopword_lines")
    return _stopset(lines, extra=SEARCH_TERMS)


STOPWORD_SET_SQL = """
SELECT DISTINCT word FROM (
  SELECT lower(w) AS word FROM (
    SELECT unnest(regexp_extract_all(line, '[^\\s]+')) AS w FROM stopword_lines)
  UNION ALL SELECT 'rowan' UNION ALL SELECT 'vale')
"""


def _ranked(counts: DataFrame, k: int) -> DataFrame:
    return top_k(counts, word_order(), k).select(F.col("rank").cast("int"), "word", "n")


def community_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent keywords of the politics community."""
    posts, lines = tables(spark, data_dir, "posts", "stopword_lines")
    stop = stopwords(lines)
    words = keyword_tokens(posts.where(in_community("politics")), "body", stop)
    return _ranked(count_words(words), k)


COMMUNITY_TOP_WORDS_SQL = f"""
WITH {_STOP_SQL},
toks AS (SELECT unnest({_TOKENS_SQL.format(t='body')}) AS tok
         FROM posts WHERE subreddit = 'politics'),
kw AS (SELECT lower(tok) AS word FROM toks WHERE regexp_full_match(tok, '[0-9A-Za-z]+')),
c AS (SELECT word, count(*) AS n FROM kw WHERE word NOT IN (SELECT word FROM stop) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word,
       CAST(n AS BIGINT) AS n
FROM c ORDER BY n DESC, word LIMIT 10
"""


def candidate_keyword_counts(posts: DataFrame, candidates: DataFrame, stop: list[str],
                             by_year: bool = False) -> DataFrame:
    tagged = politics_mentions(posts, candidates)
    keys = ["candidate"]
    if by_year:
        tagged = tagged.where(F.col("ts").isNotNull()).withColumn("year", F.year("ts"))
        keys.append("year")
    return count_words(keyword_tokens(tagged, "body", stop, keep=keys), keys)


CANDIDATE_KEYWORDS_SCHEMA = StructType([
    StructField("candidate", StringType()), StructField("rank", IntegerType()),
    StructField("word", StringType()), StructField("n", LongType())])


def top_candidate_keywords(posts: DataFrame, candidates: DataFrame, lines: DataFrame,
                           k: int = 15) -> DataFrame:
    stop = stopwords(lines)
    counts = candidate_keyword_counts(posts, candidates, stop)
    return (top_k_per_group(counts, ["candidate"], word_order(), k)
            .select("candidate", F.col("rank").cast("int"), "word", "n"))


def candidate_top_keywords(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Top keywords of the politics posts naming each candidate, one CSV for all."""
    posts, candidates, lines = tables(spark, data_dir, "posts", "candidates", "stopword_lines")
    ranked = top_candidate_keywords(posts, candidates, lines, k)
    return export_csv(ranked, job_dir(spark, "candidate_top_keywords") + "/keywords.csv",
                      CANDIDATE_KEYWORDS_SCHEMA, order=["candidate", "rank"])


CANDIDATE_TOP_KEYWORDS_SQL = f"""
WITH {_STOP_SQL},
m AS (SELECT c.full_name AS candidate, p.body FROM posts p
      JOIN (SELECT DISTINCT full_name FROM candidates) c ON strpos(p.body, c.full_name) > 0
      WHERE p.subreddit = 'politics'),
toks AS (SELECT candidate, unnest({_TOKENS_SQL.format(t='body')}) AS tok FROM m),
kw AS (SELECT candidate, lower(tok) AS word FROM toks
       WHERE regexp_full_match(tok, '[0-9A-Za-z]+')),
c AS (SELECT candidate, word, count(*) AS n FROM kw
      WHERE word NOT IN (SELECT word FROM stop) GROUP BY ALL),
r AS (SELECT candidate, CAST(row_number() OVER (PARTITION BY candidate ORDER BY n DESC, word)
             AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS n FROM c)
SELECT * FROM r WHERE rank <= 15
"""


def candidate_yearly_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top keywords per candidate and UTC year of politics posts naming them."""
    posts, candidates, lines = tables(spark, data_dir, "posts", "candidates", "stopword_lines")
    stop = stopwords(lines)
    counts = candidate_keyword_counts(posts, candidates, stop, by_year=True)
    return (top_k_per_group(counts, ["candidate", "year"], word_order(), k)
            .select("candidate", F.col("year").cast("int"), F.col("rank").cast("int"),
                    "word", "n"))


CANDIDATE_YEARLY_KEYWORDS_SQL = f"""
WITH {_STOP_SQL},
m AS (SELECT c.full_name AS candidate,
             CAST(year(make_timestamp(TRY_CAST(p.created_utc AS BIGINT) * 1000000)) AS INTEGER)
               AS year, p.body
      FROM posts p
      JOIN (SELECT DISTINCT full_name FROM candidates) c ON strpos(p.body, c.full_name) > 0
      WHERE p.subreddit = 'politics' AND regexp_full_match(p.created_utc, '[0-9]+')),
toks AS (SELECT candidate, year, unnest({_TOKENS_SQL.format(t='body')}) AS tok FROM m),
kw AS (SELECT candidate, year, lower(tok) AS word FROM toks
       WHERE regexp_full_match(tok, '[0-9A-Za-z]+')),
c AS (SELECT candidate, year, word, count(*) AS n FROM kw
      WHERE word NOT IN (SELECT word FROM stop) GROUP BY ALL),
r AS (SELECT candidate, year, CAST(row_number() OVER (PARTITION BY candidate, year
             ORDER BY n DESC, word) AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS n FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def topic_top_words_loose(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Top words of posts about the lead candidate with the loose tokenizer."""
    posts, lines = tables(spark, data_dir, "posts", "stopword_lines")
    stop = stopwords(lines)
    words = loose_tokens(posts.where(about_lead()), "body", stop)
    return _ranked(count_words(words), k)


TOPIC_TOP_WORDS_LOOSE_SQL = f"""
WITH {_STOP_SQL},
w AS (SELECT unnest(regexp_extract_all(
        regexp_replace(lower(body), '[^0-9a-z]{{2,}}', ' ', 'g'), '[^\\s]+')) AS word
      FROM posts
      WHERE coalesce((strpos(lower(body), 'rowan') > 0 AND strpos(lower(body), 'vale') > 0)
            OR strpos(lower(subreddit), 'rowan') > 0 OR strpos(lower(subreddit), 'vale') > 0,
            false)),
c AS (SELECT word, count(*) AS n FROM w WHERE word NOT IN (SELECT word FROM stop) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word,
       CAST(n AS BIGINT) AS n
FROM c ORDER BY n DESC, word LIMIT 100
"""


def politics_top_words_alnum(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Top a-z0-9 words of the politics community, stop words removed."""
    posts, lines = tables(spark, data_dir, "posts", "stopword_lines")
    stop = stopwords(lines)
    words = alnum_tokens(posts.where(in_community("politics")), "body", stop)
    return _ranked(count_words(words), k)


POLITICS_TOP_WORDS_ALNUM_SQL = f"""
WITH {_STOP_SQL},
w AS (SELECT unnest(regexp_extract_all(lower(body), '[a-z0-9]+')) AS word
      FROM posts WHERE subreddit = 'politics'),
c AS (SELECT word, count(*) AS n FROM w WHERE word NOT IN (SELECT word FROM stop) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word,
       CAST(n AS BIGINT) AS n
FROM c ORDER BY n DESC, word LIMIT 100
"""


def rising_keywords(spark: SparkSession, data_dir: str, before: tuple[date, date] = (date(2014, 1, 1), date(2015, 1, 1)),
                    after: tuple[date, date] = (date(2015, 1, 1), date(2016, 1, 1)), k: int = 15) -> DataFrame:
    """The k keywords of the politics community whose share grew most between two periods.

    A period runs from its first day up to, not including, its second one.
    """
    posts, lines = tables(spark, data_dir, "posts", "stopword_lines")
    timed = with_post_time(posts.where(in_community())).select(
        "body", in_period("ts", *before).alias("before"), in_period("ts", *after).alias("after"))
    words = keyword_tokens(timed.where("before or after"), "body", stopwords(lines), keep=["before", "after"])
    counts = checkpointed(words.groupBy("word").agg(F.count_if("before").alias("n_before"), F.count_if("after").alias("n_after")))
    total = counts.agg(F.sum("n_before").alias("before"), F.sum("n_after").alias("after")).first()
    gain = F.col("n_after") / F.lit(total["after"] or 1) - F.col("n_before") / F.lit(total["before"] or 1)
    return top_k(counts.withColumn("gain", gain), [F.desc("gain"), F.asc("word")], k).select(
        F.col("rank").cast("int"), "word", "n_before", "n_after", "gain")


RISING_KEYWORDS_SQL = f"""
WITH {_STOP_SQL},
p AS (SELECT body, year(make_timestamp(least(TRY_CAST(created_utc AS BIGINT), 253402300799) * 1000000)) AS y FROM posts
      WHERE subreddit = 'politics' AND regexp_full_match(created_utc, '[0-9]+')),
toks AS (SELECT y, unnest({_TOKENS_SQL.format(t='body')}) AS tok FROM p WHERE y IN (2014, 2015)),
kw AS (SELECT y, lower(tok) AS word FROM toks WHERE regexp_full_match(tok, '[0-9A-Za-z]+')),
c AS (SELECT word, count(*) FILTER (WHERE y = 2014) AS n_before, count(*) FILTER (WHERE y = 2015) AS n_after
      FROM kw WHERE word NOT IN (SELECT word FROM stop) GROUP BY word),
g AS (SELECT *, n_after / greatest(sum(n_after) OVER (), 1) - n_before / greatest(sum(n_before) OVER (), 1) AS gain FROM c)
SELECT CAST(row_number() OVER (ORDER BY gain DESC, word) AS INTEGER) AS rank, word, n_before, n_after, gain
FROM g ORDER BY gain DESC, word LIMIT 15
"""
