"""Physical plans: one scan, pushed filters, pruned columns, no Python in the hot path."""

import pytest

from trendloom.plans import keywords, posts, rollups, sentiment, tweets


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_yearly_volume_scans_posts_once(spark, sf_small):
    from trendloom.sources.tables import read_table
    p = read_table(spark, sf_small, "posts")
    c = read_table(spark, sf_small, "candidates")
    plan = plan_of(posts.yearly_volume(p, c))
    assert plan.count("posts.parquet") == 1
    assert "PushedFilters: [IsNotNull(subreddit), EqualTo(subreddit,politics)]" in plan
    # Only the columns the job reads reach the scan.
    assert "ReadSchema: struct<subreddit:string,body:string,created_utc:string>" in plan


def test_months_filter_reaches_scan(spark, sf_small):
    plan = plan_of(posts.posts_for_months(spark, sf_small))
    assert "In(source_file, [RC_2012-04.json,RC_2012-05.json])" in plan


def test_no_python_udfs_in_default_jobs(spark, sf_small):
    jobs = [posts.top_communities, posts.distinct_counts, keywords.community_top_words,
            sentiment.post_sentiment_scores, tweets.window_stats, rollups.hourly_polarity,
            rollups.peak_hours]
    for job in jobs:
        plan = plan_of(job(spark, sf_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_top_k_per_group_limits_before_shuffle(spark, sf_small):
    plan = plan_of(keywords.candidate_yearly_keywords(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_global_top_k_uses_take_ordered(spark, sf_small):
    plan = plan_of(posts.top_communities(spark, sf_small))
    assert "TakeOrderedAndProject" in plan


def test_command_line_runner_writes_new_folder(spark, sf_small, scratch_dir):
    from trendloom.__main__ import jobs, main
    assert "candidate_yearly_volume" in jobs() and "trend_stream" in jobs()
    out = f"{scratch_dir}/top"
    main(["top_communities", sf_small, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["rank", "subreddit", "posts"] and written.count() > 0
    with pytest.raises(Exception):
        main(["top_communities", sf_small, "--out", out])
