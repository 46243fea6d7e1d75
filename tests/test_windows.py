"""Sliding windows: a hand-sized case, the pane law, stream equals batch, restarts."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from trendloom.functions.lexicon import Lexicon
from trendloom.operators import windows as W
from trendloom.schemas import TWEETS
from trendloom.streaming import archive as A
from trendloom.streaming import trends as S
from trendloom.streaming.sources import read_tweet_stream, run

TERMS = ["rowan", "vale"]
STOP = ["rowan", "vale", "the"]
DAY = dt.datetime(2016, 4, 14)


def at(hh, mm):
    return DAY.replace(hour=hh, minute=mm)


# Made-up tweets: the hand-sized case, all on one day.
TWEETS_ROWS = [
    (1, at(10, 15), at(10, 16), "Vale rally #Vote #usa", ("Austin, TX", "US"), "en"),
    (2, at(10, 45), at(10, 46), "vale speech", None, "en"),
    (3, at(11, 30), at(11, 31), "Rowan rally #vote", None, "en"),
    (4, at(11, 40), at(11, 41), "cats #vote", None, "en"),
]


def counts_of(df, kind):
    return {(r.window_end.hour, r.key): r.n for r in df.where(F.col("kind") == kind).collect()}


def test_hand_sized_two_hour_windows(spark):
    tweets = W.tracked(spark.createDataFrame(TWEETS_ROWS, TWEETS), TERMS)
    occ = W.key_occurrences(tweets, STOP)
    counts = W.window_counts(occ, window_panes=2)
    kw = counts_of(counts, "keywords")
    assert kw[(12, "rally")] == 3  # tweet 1 counts once per hashtag
    assert (12, "speech") not in kw  # no hashtag, no count
    places = counts_of(counts, "places")
    assert places[(12, "Austin, TXUS")] == 2 and places[(12, "None")] == 1
    tags = counts_of(counts, "hashtags")
    assert tags[(12, "#Vote")] == 1 and tags[(12, "#vote")] == 1 and tags[(12, "#usa")] == 1
    per_tweet = W.window_counts(W.key_occurrences(tweets, STOP, weight="tweet"), window_panes=2)
    kw = counts_of(per_tweet, "keywords")
    assert kw[(12, "rally")] == 2 and kw[(12, "speech")] == 1
    places = counts_of(per_tweet, "places")
    assert places[(12, "None")] == 2 and places[(12, "Austin, TXUS")] == 1


def test_sliding_equals_direct_window(spark, sf_small):
    """Panes summed into windows equal Spark's own sliding window() on raw rows."""
    tweets = W.tracked(spark.read.parquet(f"{sf_small}/tweets.parquet"), TERMS)
    occ = W.key_occurrences(tweets, STOP)
    via_panes = W.window_counts(occ)
    direct = (occ.groupBy("kind", F.window("ts", "12 hours", "1 hour").getField("end")
                          .alias("window_end"), "key")
              .agg(F.sum("w").cast("bigint").alias("n")))
    assert via_panes.exceptAll(direct).count() == 0
    assert direct.exceptAll(via_panes).count() == 0


def test_twelve_hourly_counts_sum_to_sliding_total(spark, sf_small):
    tweets = W.tracked(spark.read.parquet(f"{sf_small}/tweets.parquet"), TERMS)
    occ = W.key_occurrences(tweets, STOP)
    hourly = W.pane_counts(occ).agg(F.sum("n")).first()[0]
    sliding = W.window_counts(occ).agg(F.sum("n")).first()[0]
    assert sliding == 12 * hourly


def _split_files(spark, src, folder, parts=3):
    df = spark.read.parquet(src).orderBy("received_at")
    rows = df.collect()
    size = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, TWEETS).coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def test_trends_stream_equals_batch_across_restart(spark, sf_small, scratch_dir):
    src = f"{sf_small}/tweets.parquet"
    parts = _split_files(spark, src, f"{scratch_dir}/staged")
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    lex = Lexicon(["great", "good"], ["bad"])
    root, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    # First run sees two files; the restart sees a third and must resume.
    for i, part in enumerate(parts):
        shutil.copytree(part, f"{landing}/part{i}")
        if i == 0:
            continue
        stream = read_tweet_stream(spark, landing + "/*", max_files_per_trigger=1)
        run(S.start_trends(stream, root, ckpt, STOP, TERMS, lex))
    got = S.read_windows(spark, root)
    tweets = W.tracked(spark.read.parquet(src), TERMS)
    want = W.window_counts(W.key_occurrences(tweets, STOP)).select("kind", "window_end", "key", "n")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    stats = S.read_stats(spark, root)
    assert stats.exceptAll(W.window_stats(want)).count() == 0
    top = S.read_top_texts(spark, root)
    assert top.agg(F.max("rank")).first()[0] <= 40
    snaps = spark.read.option("recursiveFileLookup", "true").text(f"{root}/trends")
    assert snaps.count() == want.count()


def test_late_tweet_rewrites_only_its_windows(spark, scratch_dir):
    # Made-up tweets: one a month later, then one that comes late for the first day.
    later = (5, DAY + dt.timedelta(days=30), DAY + dt.timedelta(days=30), "vale rally #vote", None, "en")
    late = (6, at(10, 50), DAY + dt.timedelta(days=30), "vale rally #vote", None, "en")
    writer = S.TrendWriter(scratch_dir, STOP, TERMS, Lexicon([], []))

    def snapshot_files():
        return {(path, os.stat(path).st_ino) for folder, _, files in os.walk(f"{scratch_dir}/trends")
                for f in files if f.startswith("part-") for path in [os.path.join(folder, f)]}

    writer(spark.createDataFrame([*TWEETS_ROWS, later], TWEETS), 0)
    before = snapshot_files()
    writer(spark.createDataFrame([late], TWEETS), 1)
    fresh = {os.path.dirname(f) for f, _ in snapshot_files() - before}
    assert len(fresh) == 12 * len(W.KINDS)
    assert f"{scratch_dir}/trends/keywords/k-{int(at(11, 0).timestamp() * 1000)}" in fresh
    every = W.tracked(spark.createDataFrame([*TWEETS_ROWS, later, late], TWEETS), TERMS)
    want = W.window_counts(W.key_occurrences(every, STOP)).select("kind", "window_end", "key", "n")
    assert sorted(S.read_windows(spark, scratch_dir).collect()) == sorted(want.collect())


def test_stream_report_covers_every_window(spark, sf_small):
    from trendloom.plans.rollups import stream_rollup_report
    tweets = W.tracked(spark.read.parquet(f"{sf_small}/tweets.parquet"), TERMS)
    texts = W.window_counts(W.key_occurrences(tweets, STOP)).where("kind = 'tweets'")
    want = {r[0]: r[1] for r in texts.groupBy("window_end").agg(F.sum("n")).collect()}
    report = stream_rollup_report(spark, sf_small).collect()
    assert {r.hour: r.tweets for r in report} == want
    assert all(-1 <= r.sentiment <= 1 and 0 < len(r.hashtags) <= 10 for r in report)


def test_replayed_batch_is_idempotent(spark, sf_small, scratch_dir):
    tweets = spark.read.parquet(f"{sf_small}/tweets.parquet")
    writer = S.PaneWriter(scratch_dir, STOP, TERMS)
    writer(tweets, 0)
    once = S.read_panes(spark, scratch_dir).collect()
    writer(tweets, 0)
    assert sorted(S.read_panes(spark, scratch_dir).collect()) == sorted(once)


def test_dedup_keeps_first_delivery_across_batches(spark, scratch_dir):
    t0 = at(10, 0)
    # Made-up deliveries: tweet 1 twice in one batch, then again in a later batch.
    b0 = spark.createDataFrame([
        (1, t0, at(10, 5), "first", None, "en"),
        (1, t0, at(10, 1), "earlier copy", None, "en"),
        (2, t0, at(10, 2), "other", None, "en"),
        (None, t0, at(10, 3), "no id", None, "en")], TWEETS)
    b1 = spark.createDataFrame([(1, t0, at(12, 0), "late copy", None, "en"),
                                (3, t0, at(12, 1), "new", None, "en")], TWEETS)
    from trendloom.streaming.sources import ensure_table
    ensure_table(spark, f"{scratch_dir}/dedup", A.DEDUP_SCHEMA)
    writer = A.DedupWriter(scratch_dir)
    writer(b0, 0)
    writer(b1, 1)
    writer(b1, 1)  # a replay of batch 1 changes nothing
    got = {r.tweet_id: r.text for r in A.read_dedup(spark, scratch_dir).collect()}
    assert got == {1: "earlier copy", 2: "other", 3: "new"}


def test_archive_quarantines_incomplete_rows(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    rows = TWEETS_ROWS + [(None, at(9, 0), at(9, 1), "x", None, "en"),
                          (9, None, at(9, 1), "y", None, "en")]
    spark.createDataFrame(rows, TWEETS).write.parquet(landing)
    stream = read_tweet_stream(spark, landing)
    for q in A.start_archive(stream, f"{scratch_dir}/out", f"{scratch_dir}/ckpt"):
        run(q)
    assert A.read_archive(spark, f"{scratch_dir}/out").count() == 4
    assert spark.read.parquet(f"{scratch_dir}/out/quarantine").count() == 2
    # A restart with no new files writes nothing more.
    stream = read_tweet_stream(spark, landing)
    for q in A.start_archive(stream, f"{scratch_dir}/out", f"{scratch_dir}/ckpt"):
        run(q)
    assert A.read_archive(spark, f"{scratch_dir}/out").count() == 4


def test_distinct_estimates_within_five_percent(spark, sf_small):
    tweets = W.tracked(spark.read.parquet(f"{sf_small}/tweets.parquet"), TERMS)
    occ = W.key_occurrences(tweets, STOP)
    exact = W.window_stats(W.window_counts(occ))
    approx = W.window_distinct_estimates(W.pane_sketches(occ)).withColumnRenamed("n_keys", "est")
    joined = exact.join(approx, ["window_end", "kind"], "full").collect()
    assert all(r.n_keys is not None and r.est is not None for r in joined)
    assert all(abs(r.est - r.n_keys) <= 0.05 * r.n_keys for r in joined)


def test_trend_snapshots_feed_the_rollups(spark, sf_small, scratch_dir):
    """The trends job's TSV snapshots parse back into its own window counts."""
    from trendloom.sources.snapshots import read_snapshot_lines, split_snapshot_lines
    landing = f"{scratch_dir}/landing"
    spark.read.parquet(f"{sf_small}/tweets.parquet").write.parquet(landing)
    root = f"{scratch_dir}/out"
    stream = read_tweet_stream(spark, landing)
    run(S.start_trends(stream, root, f"{scratch_dir}/ckpt", STOP, TERMS, Lexicon([], [])))
    valid, quarantine = split_snapshot_lines(read_snapshot_lines(spark, f"{root}/trends"))
    windows = S.read_windows(spark, root).select(
        "kind", "window_end", _line_key("key").alias("key"), "n")
    assert quarantine.count() == 0
    assert valid.exceptAll(windows).count() == 0 and windows.exceptAll(valid).count() == 0


def _line_key(col):
    from trendloom.functions.text import sanitize
    return sanitize(F.col(col), "line")


def test_merged_panes_count_every_batch_once(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(S, "MERGE_EVERY", 3)
    writer = S.PaneWriter(scratch_dir, STOP, TERMS)
    batches = [spark.createDataFrame([row], TWEETS) for row in TWEETS_ROWS * 3]
    for number, batch in enumerate(batches):
        writer(batch, number)
        if number % 4 == 2:  # repeated after a failure, once right behind a merge
            writer(batch, number)
    want = W.pane_counts(W.key_occurrences(W.tracked(spark.createDataFrame(TWEETS_ROWS * 3, TWEETS), TERMS), STOP))
    assert sorted(map(tuple, S.read_panes(spark, scratch_dir).select("kind", "key", "pane_end", "n").collect())) == sorted(
        map(tuple, want.select("kind", "key", "pane_end", "n").collect()))
    current = S._current_panes(spark, scratch_dir, None).select("day", "merged", "batch").distinct()
    assert current.groupBy("day").count().agg(F.max("count")).first()[0] <= 3


def test_published_windows_replace_earlier_parts(spark, scratch_dir):
    from trendloom.streaming.publish import publish_snapshots
    out = f"{scratch_dir}/trends"
    for lines in (["a\t3", "b\t2", "c\t1"], ["a\t4"]):
        rows = spark.createDataFrame([("tweets", 5000, line) for line in lines], "kind string, window_ms long, value string")
        (rows.repartitionByRange(len(lines), "value").write.mode("overwrite").partitionBy("kind", "window_ms")
         .text(f"{scratch_dir}/staged"))
        publish_snapshots(spark, f"{scratch_dir}/staged", out)
        assert sorted(r[0] for r in spark.read.text(f"{out}/tweets/t-5000").collect()) == lines
