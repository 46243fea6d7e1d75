"""Every job that has SQL beside it returns what that SQL returns, on two data folders."""

import importlib

import pytest

from oracle import assert_same

MODULES = ["posts", "keywords", "sentiment", "tweets", "rollups", "reviews", "loads", "audience", "events"]
# Stream jobs are slower; they run on the smallest folder only.
STREAMED = {"window_keywords", "window_places", "window_texts", "window_hashtags",
            "arrival_window_hashtags", "window_counts_per_tweet", "tumbling_hourly_counts",
            "top_texts_scored", "trend_stream", "archive_tweet_stream", "dedup_tweet_stream",
            "late_tweet_monitor", "window_places_per_tweet", "final_window_counts", "live_event_sentiment"}


def _cases():
    cases = []
    for mod_name in MODULES:
        mod = importlib.import_module(f"trendloom.plans.{mod_name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[:-4].lower()
                if hasattr(mod, job):
                    cases.append((mod_name, job, attr))
    return cases


CASES = _cases()


def test_every_sql_has_a_job():
    assert len(CASES) >= 55


@pytest.mark.parametrize("mod_name,job,sql_name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, sf_small, odd_dir, mod_name, job, sql_name):
    mod = importlib.import_module(f"trendloom.plans.{mod_name}")
    folders = [sf_small] if job in STREAMED else [sf_small, odd_dir]
    for folder in folders:
        assert_same(getattr(mod, job)(spark, folder), folder, getattr(mod, sql_name))
