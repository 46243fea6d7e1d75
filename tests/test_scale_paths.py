"""Paths taken at scale give the same answers as the small-data paths."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendloom.operators import windows as W
from trendloom.operators.keywords import StopWords, keyword_tokens, stopword_set
from trendloom.plans import posts as P


def test_large_stopword_set_uses_anti_join(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/stopword_lines.parquet")
    words = stopword_set(lines, ["rowan", "vale"])
    small = StopWords.from_words(words)
    large = StopWords.from_words(words, limit=3)
    assert small.small and not large.small
    posts = spark.read.parquet(f"{sf_small}/posts.parquet").where("subreddit = 'politics'")
    a = keyword_tokens(posts, "body", small)
    b = keyword_tokens(posts, "body", large)
    assert "LeftAnti" in b._jdf.queryExecution().optimizedPlan().toString()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    tweets = W.tracked(spark.read.parquet(f"{sf_small}/tweets.parquet"), ["rowan", "vale"])
    oa = W.key_occurrences(tweets, small)
    ob = W.key_occurrences(tweets, large)
    assert oa.exceptAll(ob).count() == 0 and ob.exceptAll(oa).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    posts = spark.read.parquet(f"{sf_small}/posts.parquet")
    cands = spark.read.parquet(f"{sf_small}/candidates.parquet")
    base = sorted(P.yearly_volume(posts, cands).collect())
    for n in (1, 3, 17):
        assert sorted(P.yearly_volume(posts.repartition(n), cands).collect()) == base


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 47), st.sampled_from(["a", "b", "c"])),
                min_size=1, max_size=40))
def test_sliding_total_is_twelve_times_pane_total(spark, events):
    rows = [(_at_hour(h), "hashtags", k, 1 + h % 3) for h, k in events]
    occ = spark.createDataFrame(rows, "ts timestamp, kind string, key string, w int")
    panes = W.pane_counts(occ).agg(F.sum("n")).first()[0]
    slid = W.window_counts(occ).agg(F.sum("n")).first()[0]
    assert slid == 12 * panes


def _at_hour(hour):
    import datetime as dt
    return dt.datetime(2016, 3, 1) + dt.timedelta(hours=hour, minutes=17)


def test_large_lexicon_scores_by_join(spark, sf_small):
    from trendloom.functions.lexicon import Lexicon
    words = spark.read.parquet(f"{sf_small}/sentiment_words.parquet")
    small, large = Lexicon.from_table(words), Lexicon.from_table(words, limit=5)
    assert small.small and not large.small
    posts = spark.read.parquet(f"{sf_small}/posts.parquet").select("post_id", "body")
    for method in ("add_score", "add_polarity", "add_counts"):
        a = getattr(small, method)(posts, "body")
        b = getattr(large, method)(posts, "body")
        assert sorted(a.collect()) == sorted(b.collect()), method
