"""Jobs over the tweet stream: tracking, hashtags, sliding windows and the trends job.

Jobs whose result is defined over the stream read ``tweets`` with
``readStream`` and run to completion with an ``availableNow`` trigger in a
fresh folder below the session's shared checkpoint folder; the returned
DataFrame is read from what the stream wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions import text as T
from trendloom.functions.lexicon import Lexicon
from trendloom.operators import windows as W
from trendloom.operators.keywords import stopwords
from trendloom.operators.mentions import candidate_names, tag_mentions
from trendloom.plans.common import SEARCH_TERMS, job_dir, tables
from trendloom.streaming import archive as A
from trendloom.streaming import closed as C
from trendloom.streaming import trends as S
from trendloom.streaming.sources import read_tweet_table_stream, run


def _tweet_stop_words(spark: SparkSession, data_dir: str):
    """Stop words of the trends job: the stop-word file plus the search terms."""
    (lines,) = tables(spark, data_dir, "stopword_lines")
    return stopwords(lines, extra=SEARCH_TERMS)


# -- batch jobs ------------------------------------------------------------

def tracked_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets matching the search terms as whole a-z0-9 words."""
    (tweets,) = tables(spark, data_dir, "tweets")
    return W.tracked(tweets, SEARCH_TERMS).select("tweet_id", "ts", "text")


_TRACKED_SQL = ("regexp_matches(lower(text), '(^|[^a-z0-9])(rowan|vale)([^a-z0-9]|$)')")
_PLACE_SQL = ("CASE WHEN place IS NULL OR (place.full_name IS NULL AND place.country_code IS NULL)"
              " THEN 'None' ELSE coalesce(place.full_name, '') || coalesce(place.country_code, '')"
              " END")
_TAGS_SQL = "list_filter(string_split(text, ' '), lambda p: starts_with(p, '#'))"
_STOPL_SQL = """stopl AS (SELECT list(word) AS l FROM (
  SELECT DISTINCT lower(w) AS word FROM (
    SELECT unnest(regexp_extract_all(line, '[^\\s]+')) AS w FROM stopword_lines)
  UNION SELECT 'rowan' UNION SELECT 'vale'))"""
_KW_SQL = ("list_filter(regexp_extract_all(lower(text), '[a-z0-9#@]+'), lambda p: len(p) > 1 "
           "AND NOT starts_with(p, '#') AND NOT starts_with(p, '@') AND NOT starts_with(p, 'http')"
           " AND NOT list_contains(stopl.l, p))")


def _end_sql(t: str, i: str = "0") -> str:
    return f"make_timestamp(CAST((floor(epoch({t}) / 3600) + 1 + {i}) * 3600 AS BIGINT) * 1000000)"


def _occ_sql(weight: str = "hashtag", time_col: str = "ts") -> str:
    """CTEs ending in occ(t, kind, key): one row per counted occurrence."""
    if weight == "hashtag":
        return f"""{_STOPL_SQL},
tr AS (SELECT * FROM tweets WHERE {_TRACKED_SQL}),
tg AS (SELECT {time_col} AS t, text, place, unnest({_TAGS_SQL}) AS tag FROM tr),
occ AS (
  SELECT t, 'hashtags' AS kind, tag AS key FROM tg
  UNION ALL SELECT t, 'tweets', lower(text) FROM tg
  UNION ALL SELECT t, 'places', {_PLACE_SQL} FROM tg
  UNION ALL SELECT t, 'keywords', kw FROM (SELECT t, unnest({_KW_SQL}) AS kw FROM tg, stopl))"""
    return f"""{_STOPL_SQL},
tr AS (SELECT {time_col} AS t, text, place FROM tweets WHERE {_TRACKED_SQL}),
occ AS (
  SELECT t, 'hashtags' AS kind, tag AS key FROM (SELECT t, unnest({_TAGS_SQL}) AS tag FROM tr)
  UNION ALL SELECT t, 'tweets', lower(text) FROM tr
  UNION ALL SELECT t, 'places', {_PLACE_SQL} FROM tr
  UNION ALL SELECT t, 'keywords', kw FROM (SELECT t, unnest({_KW_SQL}) AS kw FROM tr, stopl))"""


def _windows_sql(weight: str = "hashtag", time_col: str = "ts", panes: int = 12) -> str:
    return f"""WITH {_occ_sql(weight, time_col)},
win AS (SELECT kind, key, {_end_sql('t', 'r.i')} AS window_end FROM occ, range(0, {panes}) r(i)),
cnt AS (SELECT kind, window_end, key, CAST(count(*) AS BIGINT) AS n FROM win GROUP BY ALL)"""


TRACKED_TWEETS_SQL = f"SELECT tweet_id, ts, text FROM tweets WHERE {_TRACKED_SQL}"


def hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hashtag occurrence of each tracked tweet."""
    (tweets,) = tables(spark, data_dir, "tweets")
    return (W.tracked(tweets, SEARCH_TERMS)
            .select("tweet_id", "ts", F.explode(T.hashtags("text")).alias("tag"),
                    T.place_label("place").alias("place"), F.lower("text").alias("text")))


HASHTAG_OCCURRENCES_SQL = f"""
SELECT tweet_id, ts, unnest({_TAGS_SQL}) AS tag, {_PLACE_SQL} AS place, lower(text) AS text
FROM tweets WHERE {_TRACKED_SQL}
"""


def candidate_tweet_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets naming each candidate (case-insensitively) per UTC hour."""
    tweets, candidates = tables(spark, data_dir, "tweets", "candidates")
    names = candidate_names(candidates)
    tagged = tag_mentions(tweets.select("ts", "text"), names, text_col="text", ignore_case=True)
    return (tagged.groupBy("candidate", F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("tweets")))


CANDIDATE_TWEET_VOLUME_HOURLY_SQL = """
SELECT c.full_name AS candidate,
       make_timestamp(CAST(floor(epoch(t.ts) / 3600) * 3600 AS BIGINT) * 1000000) AS hour,
       CAST(count(*) AS BIGINT) AS tweets
FROM tweets t JOIN (SELECT DISTINCT full_name FROM candidates) c
  ON strpos(lower(t.text), lower(c.full_name)) > 0
GROUP BY 1, 2
"""


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys of each kind per 12-hour window sliding hourly."""
    (tweets,) = tables(spark, data_dir, "tweets")
    stop = _tweet_stop_words(spark, data_dir)
    occ = W.key_occurrences(W.tracked(tweets, SEARCH_TERMS), stop)
    return W.window_stats(W.window_counts(occ))


WINDOW_STATS_SQL = f"""{_windows_sql()}
SELECT window_end, kind, CAST(count(*) AS BIGINT) AS n_keys FROM cnt GROUP BY ALL
"""


def window_distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys per kind and window from merged pane sketches."""
    (tweets,) = tables(spark, data_dir, "tweets")
    stop = _tweet_stop_words(spark, data_dir)
    occ = W.key_occurrences(W.tracked(tweets, SEARCH_TERMS), stop)
    return W.window_distinct_estimates(W.pane_sketches(occ))


def retweet_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each text carried by two tweets or more spread over hours and places.

    Texts are compared in lower case. A tweet counts once however often it was
    delivered, at its earliest time. Counts are taken per hour first, so a text
    that floods the stream reaches its last group as one row per hour.
    """
    (tweets,) = tables(spark, data_dir, "tweets")
    rows = tweets.where("text is not null").select(
        F.lower("text").alias("text"), "tweet_id", "ts", F.col("place.full_name").alias("place"))
    hour = F.date_trunc("hour", "ts")
    hours = (rows.groupBy("text", "tweet_id").agg(F.min("ts").alias("ts"))
             .groupBy("text", hour.alias("hour"))
             .agg(F.count("*").alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")))
    earlier_first = F.struct("n", -F.unix_timestamp("hour"))
    spread = (hours.groupBy("text")
              .agg(F.sum("n").alias("tweets"), F.min("first").alias("first_ts"), F.max("last").alias("last_ts"),
                   F.max_by("hour", earlier_first).alias("peak_hour"), F.max("n").alias("peak_tweets"))
              .where("tweets > 1"))
    places = (rows.where("place is not null").select("text", "place").distinct()
              .groupBy("text").agg(F.count("*").alias("places")))
    return spread.join(places, "text", "left").fillna(0, ["places"])


RETWEET_SPREAD_SQL = """
WITH r AS (SELECT lower(text) AS text, tweet_id, ts, place.full_name AS place FROM tweets),
once AS (SELECT text, tweet_id, min(ts) AS ts FROM r GROUP BY ALL),
hours AS (SELECT text, make_timestamp(CAST(floor(epoch_us(ts) / 3600000000) * 3600000000 AS BIGINT)) AS hour,
                 count(*) AS n FROM once GROUP BY ALL),
peak AS (SELECT text, hour, n FROM hours
         QUALIFY row_number() OVER (PARTITION BY text ORDER BY n DESC, hour) = 1),
spread AS (SELECT text, count(*) AS tweets, min(ts) AS first_ts, max(ts) AS last_ts
           FROM once GROUP BY text HAVING count(*) > 1),
places AS (SELECT text, count(DISTINCT place) AS places FROM r GROUP BY text)
SELECT text, tweets, first_ts, last_ts, hour AS peak_hour, n AS peak_tweets, places
FROM spread JOIN peak USING (text) JOIN places USING (text)
"""


# -- stream jobs -----------------------------------------------------------

def stream_panes(spark: SparkSession, data_dir: str, job: str, kinds: Sequence[str],
                 weight: str = "hashtag", time_col: str = "ts") -> DataFrame:
    """Run the pane stream over the tweets and return the merged pane counts."""
    stop = _tweet_stop_words(spark, data_dir) if "keywords" in kinds else []
    root = job_dir(spark, job)
    stream = read_tweet_table_stream(spark, data_dir)
    run(S.start_pane_stream(stream, root, f"{root}/_checkpoint", stop, SEARCH_TERMS, weight,
                            time_col, kinds))
    return S.read_panes(spark, root)


def _sliding(spark, data_dir, job, kind, out_col, weight="hashtag", time_col="ts"):
    panes = stream_panes(spark, data_dir, job, [kind], weight, time_col)
    return (W.slide_panes(panes).where(F.col("kind") == kind)
            .select("window_end", F.col("key").alias(out_col), "n"))


def window_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword counts of tracked tweets per 12-hour window sliding hourly."""
    return _sliding(spark, data_dir, "window_keywords", "keywords", "keyword")


def window_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place counts per sliding window, tweets without a place as 'None'."""
    return _sliding(spark, data_dir, "window_places", "places", "place")


def window_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of identical lower-cased texts per sliding window."""
    return _sliding(spark, data_dir, "window_texts", "tweets", "text")


def window_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive hashtag counts per sliding window."""
    return _sliding(spark, data_dir, "window_hashtags", "hashtags", "tag")


def arrival_window_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag counts per sliding window of arrival time (received_at)."""
    return _sliding(spark, data_dir, "arrival_window_hashtags", "hashtags", "tag",
                    time_col="received_at")


def _kind_sql(kind: str, col: str, time_col: str = "ts") -> str:
    return f"""{_windows_sql(time_col=time_col)}
SELECT window_end, key AS {col}, n FROM cnt WHERE kind = '{kind}'
"""


WINDOW_KEYWORDS_SQL = _kind_sql("keywords", "keyword")
WINDOW_PLACES_SQL = _kind_sql("places", "place")
WINDOW_TEXTS_SQL = _kind_sql("tweets", "text")
WINDOW_HASHTAGS_SQL = _kind_sql("hashtags", "tag")
ARRIVAL_WINDOW_HASHTAGS_SQL = _kind_sql("hashtags", "tag", "received_at")


def final_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding-window counts of the four kinds, each window published once, an hour after its end."""
    stop = _tweet_stop_words(spark, data_dir)
    root = job_dir(spark, "final_window_counts")
    tweets = W.tracked(read_tweet_table_stream(spark, data_dir), SEARCH_TERMS)
    run(C.start_closed_windows(W.key_occurrences(tweets, stop), root, f"{root}/_checkpoint"))
    return C.read_closed_windows(spark, root)


# The tweets come as one batch, so none is late, and the last hours stay open.
FINAL_WINDOW_COUNTS_SQL = f"""{_windows_sql()}
SELECT kind, window_end, key, n FROM cnt
WHERE window_end <= (SELECT date_trunc('milliseconds', max(t)) - INTERVAL 1 HOUR FROM occ)
"""


def window_counts_per_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding-window counts of the four kinds, each tracked tweet counted once."""
    panes = stream_panes(spark, data_dir, "window_counts_per_tweet", W.KINDS, weight="tweet")
    return W.slide_panes(panes).select("kind", "window_end", "key", "n")


WINDOW_COUNTS_PER_TWEET_SQL = f"""{_windows_sql(weight='tweet')}
SELECT kind, window_end, key, n FROM cnt
"""


def window_places_per_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place counts per sliding window, each tracked tweet counted once."""
    return _sliding(spark, data_dir, "window_places_per_tweet", "places", "place", weight="tweet")


WINDOW_PLACES_PER_TWEET_SQL = f"""{_windows_sql(weight='tweet')}
SELECT window_end, key AS place, n FROM cnt WHERE kind = 'places'
"""


def tumbling_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """True hourly counts of the four kinds in one-hour tumbling windows."""
    panes = stream_panes(spark, data_dir, "tumbling_hourly_counts", W.KINDS)
    return panes.select("kind", F.col("pane_end").alias("window_end"), "key", "n")


TUMBLING_HOURLY_COUNTS_SQL = f"""{_windows_sql(panes=1)}
SELECT kind, window_end, key, n FROM cnt
"""


def top_texts_scored(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    """The k most repeated texts per sliding window, with lexicon scores."""
    (words,) = tables(spark, data_dir, "sentiment_words")
    lex = Lexicon.from_table(words)
    panes = stream_panes(spark, data_dir, "top_texts_scored", ["tweets"])
    top = W.top_texts(W.slide_panes(panes), k)
    return lex.add_score(top.select("window_end", F.col("rank").cast("int"), "text", "n"), "text")


def _score_text_sql(t: str) -> str:
    p = (f"len(list_filter(regexp_extract_all(lower({t}), '[a-z0-9]+'), "
         f"lambda x: list_contains(lex.pos, x)))")
    n = (f"len(list_filter(regexp_extract_all(lower({t}), '[a-z0-9]+'), "
         f"lambda x: list_contains(lex.neg, x)))")
    return f"(CASE WHEN {p} + {n} > 0 THEN ({p} - {n}) / ({p} + {n}) ELSE 0.0 END)::DOUBLE"


TOP_TEXTS_SCORED_SQL = f"""{_windows_sql()},
lex AS (SELECT list(word) FILTER (WHERE polarity = 1) AS pos,
               list(word) FILTER (WHERE polarity = -1) AS neg FROM sentiment_words),
r AS (SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY n DESC, key)
             AS INTEGER) AS rank, key AS text, n FROM cnt WHERE kind = 'tweets')
SELECT window_end, rank, text, n, {_score_text_sql('text')} AS score FROM r, lex WHERE rank <= 40
"""


def run_trends(spark: SparkSession, data_dir: str, job: str) -> str:
    """Run the trends job over the tweets; returns the folder of all that it wrote."""
    (words,) = tables(spark, data_dir, "sentiment_words")
    lex = Lexicon.from_table(words)
    stop = _tweet_stop_words(spark, data_dir)
    root = job_dir(spark, job)
    stream = read_tweet_table_stream(spark, data_dir)
    run(S.start_trends(stream, root, f"{root}/_checkpoint", stop, SEARCH_TERMS, lex))
    return root


def trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming trends job; returns its window counts of all four kinds.

    Beside the counts it writes count-descending TSV snapshots per kind and
    window, the distinct-key counts per window and the scored top texts.
    """
    root = run_trends(spark, data_dir, "trend_stream")
    return S.read_windows(spark, root).select("kind", "window_end", "key", "n")


TREND_STREAM_SQL = f"""{_windows_sql()}
SELECT kind, window_end, key, n FROM cnt
"""


# -- landing jobs ----------------------------------------------------------

def archive_tweet_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw tweet stream partitioned by day; incomplete rows quarantined."""
    root = job_dir(spark, "archive_tweet_stream")
    stream = read_tweet_table_stream(spark, data_dir)
    for query in A.start_archive(stream, root, f"{root}/_checkpoint"):
        run(query)
    return A.read_archive(spark, root)


ARCHIVE_TWEET_STREAM_SQL = """
SELECT tweet_id, ts, received_at, text, place, lang, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day
FROM tweets WHERE tweet_id IS NOT NULL AND ts IS NOT NULL AND text IS NOT NULL
"""


def dedup_tweet_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop redelivered tweets, keeping each tweet_id's first delivery."""
    root = job_dir(spark, "dedup_tweet_stream")
    stream = read_tweet_table_stream(spark, data_dir)
    run(A.start_dedup(stream, root, f"{root}/_checkpoint"))
    return A.read_dedup(spark, root)


DEDUP_TWEET_STREAM_SQL = """
SELECT tweet_id, ts, received_at, text FROM tweets WHERE tweet_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at) = 1
"""


def late_tweet_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per arrival hour and how many came over 10 minutes late."""
    root = job_dir(spark, "late_tweet_monitor")
    stream = read_tweet_table_stream(spark, data_dir)
    run(A.start_lateness(stream, root, f"{root}/_checkpoint"))
    return A.read_lateness(spark, root)


LATE_TWEET_MONITOR_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us(received_at) / 3600000000) * 3600000000 AS BIGINT))
         AS hour,
       CAST(count(*) AS BIGINT) AS received,
       CAST(count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 600) AS BIGINT)
         AS late,
       (count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 600))
         / count(*)::DOUBLE AS late_share,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6)::DOUBLE AS max_delay_s
FROM tweets GROUP BY 1
"""
