"""Sliding-window counts of tweet keys, built from one-hour panes.

A tracked tweet is turned into ``(kind, key)`` occurrences of four kinds:
``hashtags`` (the tag), ``tweets`` (the lower-cased text), ``places`` (the
place label) and ``keywords`` (each keyword of the text). Occurrences are
counted per one-hour pane; a 12-hour window sliding by one hour is the sum
of its 12 panes. Expanding each pane *count* into its windows, rather than
each raw row, keeps the data copied per window to one row per distinct key
and pane. Every function works on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions import text as T
from trendloom.operators.ranking import top_k_per_group

KINDS = ("keywords", "places", "tweets", "hashtags")
HOUR = 3600


def tracked(tweets: DataFrame, terms: Sequence[str], text_col: str = "text") -> DataFrame:
    """Tweets whose lower-cased text has a term among its a-z0-9 runs."""
    return tweets.where(F.coalesce(T.has_word(text_col, terms), F.lit(False)))


def _pair(kind: str, key: Column, weight) -> Column:
    return F.struct(F.lit(kind).alias("kind"), key.cast("string").alias("key"),
                    (weight if isinstance(weight, Column) else F.lit(weight)).cast("int")
                    .alias("w"))


def _small_stop(stop) -> list[str] | None:
    """The stop words as a list when they can be tested in place, else None."""
    if getattr(stop, "small", True):
        return list(stop) if stop else []
    return None


def keywords_of(text: Column, stop) -> Column:
    words = T.tweet_words(text)
    small = _small_stop(stop)
    if small:
        words = F.filter(words, lambda w: ~w.isin(small))
    return words


def key_occurrences(tweets: DataFrame, stop, weight: str = "hashtag",
                    time_col: str = "ts", kinds: Sequence[str] = KINDS) -> DataFrame:
    """Rows of (time, kind, key, w): each key a tweet contributes, with its weight.

    ``weight='hashtag'`` counts a tweet once per hashtag occurrence for every
    kind, and not at all without a hashtag: each tag adds 1 to itself, and
    the text, the place and every keyword occurrence carry weight k, the
    number of hashtag occurrences. ``weight='tweet'`` gives every key weight
    1. Carrying k as a weight instead of repeating rows k times keeps the
    rows per tweet independent of its hashtags. ``stop`` is a list of stop
    words or a ``StopWords`` set; a large set is removed with an anti join.
    """
    occ = _key_occurrences(tweets, stop, weight, time_col, kinds)
    if "keywords" in kinds and _small_stop(stop) is None:
        stop_keys = stop.table.select(F.lit("keywords").alias("kind"), F.col("word").alias("key"))
        occ = (occ.join(stop_keys, ["kind", "key"], "left_anti")
               .select(time_col, "kind", "key", "w"))
    return occ


def _key_occurrences(tweets: DataFrame, stop, weight: str, time_col: str,
                     kinds: Sequence[str]) -> DataFrame:
    if weight not in ("hashtag", "tweet"):
        raise ValueError(f"unknown weight {weight!r}")
    # Tags and the weight are computed once per tweet in their own columns,
    # so the lambdas below read them instead of re-running the regex.
    base = tweets.select(time_col, "text", "place",
                         T.hashtags(F.col("text")).alias("_tags"))
    base = base.withColumn("_w", F.size("_tags") if weight == "hashtag" else F.lit(1))
    w = F.col("_w")
    parts = []
    if "hashtags" in kinds:
        parts.append(F.transform("_tags", lambda t: _pair("hashtags", t, 1)))
    singles = []
    if "tweets" in kinds:
        singles.append(_pair("tweets", F.lower(F.col("text")), w))
    if "places" in kinds:
        singles.append(_pair("places", T.place_label(F.col("place")), w))
    if singles:
        parts.append(F.array(*singles))
    if "keywords" in kinds:
        parts.append(F.transform(keywords_of(F.col("text"), stop),
                                 lambda k: _pair("keywords", k, w)))
    pairs = F.concat(*parts) if len(parts) > 1 else parts[0]
    return base.select(F.col(time_col), F.inline(pairs)).where(F.col("w") > 0)


def pane_end(ts: Column, pane_seconds: int = HOUR) -> Column:
    """End of the pane holding ts: panes are [end - pane, end), aligned to the epoch."""
    return F.window(ts, f"{pane_seconds} seconds").getField("end")


def pane_counts(occurrences: DataFrame, time_col: str = "ts",
                pane_seconds: int = HOUR) -> DataFrame:
    """(kind, key, pane_end, n): weighted occurrences per tumbling pane."""
    return (occurrences.groupBy("kind", "key", pane_end(F.col(time_col), pane_seconds)
                                .alias("pane_end"))
            .agg(F.sum("w").cast("bigint").alias("n")))


def slide_panes(panes: DataFrame, window_panes: int = 12, pane_seconds: int = HOUR,
                value: str = "n") -> DataFrame:
    """Sum pane counts into windows of ``window_panes`` panes sliding by one pane.

    A pane ending at e belongs to the windows ending at e, e + 1 pane, ...,
    e + (window_panes - 1) panes; the window [end - length, end) holds
    exactly the panes ending in (end - length, end].
    """
    offsets = F.sequence(F.lit(0), F.lit(window_panes - 1))
    shifted = panes.select(
        "kind", "key", F.explode(offsets).alias("_i"), "pane_end", value)
    window_end = F.timestamp_seconds(F.unix_seconds("pane_end") + F.col("_i") * pane_seconds)
    return (shifted.groupBy("kind", window_end.alias("window_end"), "key")
            .agg(F.sum(value).cast("bigint").alias("n"))
            .where(F.col("n") > 0))


def window_counts(occurrences: DataFrame, time_col: str = "ts", window_panes: int = 12,
                  pane_seconds: int = HOUR) -> DataFrame:
    """(kind, window_end, key, n) over sliding windows, via panes."""
    return slide_panes(pane_counts(occurrences, time_col, pane_seconds), window_panes,
                       pane_seconds)


def window_stats(counts: DataFrame) -> DataFrame:
    """Distinct keys of each kind per window: one row per (window_end, kind)."""
    return (counts.groupBy("window_end", "kind")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_keys")))


def pane_sketches(occurrences: DataFrame, time_col: str = "ts", lg_k: int = 14,
                  pane_seconds: int = HOUR) -> DataFrame:
    """(kind, pane_end, sketch): a HyperLogLog sketch of the keys of each pane."""
    return (occurrences.groupBy("kind", pane_end(F.col(time_col), pane_seconds)
                                .alias("pane_end"))
            .agg(F.hll_sketch_agg("key", lg_k).alias("sketch")))


def window_distinct_estimates(sketches: DataFrame, window_panes: int = 12,
                              pane_seconds: int = HOUR) -> DataFrame:
    """Estimated distinct keys per (window_end, kind), by merging pane sketches.

    Each window unions its 12 pane sketches, so the cost per slide is
    independent of the number of tweets and keys.
    """
    offsets = F.sequence(F.lit(0), F.lit(window_panes - 1))
    shifted = sketches.select("kind", F.explode(offsets).alias("_i"), "pane_end", "sketch")
    window_end = F.timestamp_seconds(F.unix_seconds("pane_end") + F.col("_i") * pane_seconds)
    merged = (shifted.groupBy(window_end.alias("window_end"), "kind")
              .agg(F.hll_union_agg("sketch", True).alias("sketch")))
    return merged.select("window_end", "kind",
                         F.hll_sketch_estimate("sketch").cast("bigint").alias("n_keys"))


def top_texts(counts: DataFrame, k: int = 40) -> DataFrame:
    """The k most repeated texts per window (count descending, then text)."""
    texts = counts.where(F.col("kind") == "tweets").select("window_end", F.col("key").alias("text"),
                                                           "n")
    return top_k_per_group(texts, ["window_end"], [F.desc("n"), F.asc("text")], k)
