"""Reports on events found in the tweet stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendloom.functions.lexicon import Lexicon
from trendloom.operators.mentions import candidate_names
from trendloom.plans.common import job_dir, tables
from trendloom.plans.tweets import _score_text_sql
from trendloom.streaming.events import event_sentiment, read_hours, start_hourly_mentions
from trendloom.streaming.sources import read_tweet_table_stream, run


def live_event_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of tweets, with each candidate's mentions and sentiment during and before them."""
    candidates, words = tables(spark, data_dir, "candidates", "sentiment_words")
    names, lexicon = candidate_names(candidates), Lexicon.from_table(words)
    root = job_dir(spark, "live_event_sentiment")
    stream = read_tweet_table_stream(spark, data_dir)
    run(start_hourly_mentions(stream, root, f"{root}/_checkpoint", names, lexicon))
    return event_sentiment(read_hours(spark, root), names)


LIVE_EVENT_SENTIMENT_SQL = f"""
WITH lex AS (SELECT list(word) FILTER (WHERE polarity = 1) AS pos,
                    list(word) FILTER (WHERE polarity = -1) AS neg FROM sentiment_words),
t AS (SELECT CAST(floor(epoch(ts) / 3600) * 3600 AS BIGINT) AS hour, text FROM tweets),
h AS (SELECT hour, count(*) AS n FROM t GROUP BY hour),
busy AS (SELECT a.hour FROM h a JOIN h b ON b.hour BETWEEN a.hour - 86400 AND a.hour - 3600
         GROUP BY a.hour, a.n HAVING a.n > 3 * avg(b.n)),
events AS (SELECT min(hour) AS s, max(hour) + 3600 AS e FROM (
  SELECT hour, hour - 3600 * row_number() OVER (ORDER BY hour) AS run FROM busy) GROUP BY run),
names AS (SELECT DISTINCT full_name AS candidate FROM candidates),
named AS (SELECT hour, candidate, {_score_text_sql('text')} AS score
          FROM t JOIN names ON strpos(lower(text), lower(candidate)) > 0, lex)
SELECT make_timestamp(s * 1000000) AS event_start, make_timestamp(e * 1000000) AS event_end, names.candidate,
  count(score) FILTER (WHERE hour >= s) AS tweets, avg(score) FILTER (WHERE hour >= s) AS mean_score,
  count(score) FILTER (WHERE hour < s) AS tweets_before, avg(score) FILTER (WHERE hour < s) AS mean_score_before
FROM events CROSS JOIN names LEFT JOIN named
  ON named.candidate = names.candidate AND hour >= s - 86400 AND hour < e
GROUP BY s, e, names.candidate
"""
