"""Snapshot and log parsing, carry-forward, distributed ranking and hourly reports."""

import datetime as dt
import glob
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from trendloom.operators.sequence import carry_forward, rank_within_groups
from trendloom.plans import rollups as R
from trendloom.schemas import REPORT_LINES, SNAPSHOT_LINES, TABLES
from trendloom.sources.snapshots import (
    classify_log_lines, read_log_lines, read_snapshot_lines, snapshot_hours, split_snapshot_lines,
)

# Made-up driver log in the trend job's format; \t stands between fields.
LOG = [
    "noise before any time line",
    "orphan text\t4\t0.9",
    "",
    "Thu Apr 14 16:23:46 CDT 2016",
    "hashtags\t3",
    "places\t2",
    "keywords\t5",
    "tweets\t2",
    "great rally #vote\t3\t0.5",
    "bad night #debate\t1\t-0.5",
    "has\ttab inside\t2\t0.25",
    "not scored\t2\tNone",
    "zero score\t2\t0",
]


def log_df(spark):
    rows = [("logs/a.log", i + 1, line) for i, line in enumerate(LOG)]
    return spark.createDataFrame(rows, REPORT_LINES)


def test_parse_log_carries_time_and_filters(spark):
    parsed = R.parsed_log(log_df(spark)).orderBy("line_no").collect()
    assert [(r.text, r.n, r.score) for r in parsed] == [
        ("great rally #vote", 3, 0.5), ("bad night #debate", 1, -0.5), ("has\ttab inside", 2, 0.25)]
    # 16:23:46 Chicago daylight time is 21:23:46 UTC.
    assert all(r.window_end == dt.datetime(2016, 4, 14, 21, 23, 46) for r in parsed)


def test_hourly_sentiment_weighted_by_count(spark):
    rows = R.hourly_sentiment_of(R.parsed_log(log_df(spark))).collect()
    assert len(rows) == 1
    assert rows[0].hour == dt.datetime(2016, 4, 14, 21)
    assert rows[0].n == 6
    assert abs(rows[0].sentiment - (3 * 0.5 - 0.5 + 2 * 0.25) / 6) < 1e-12


def test_standard_time_label(spark):
    rows = [("x", 1, "Mon Feb 29 20:43:47 CST 2016"), ("x", 2, "t\t1\t1.0")]
    out = classify_log_lines(spark.createDataFrame(rows, REPORT_LINES)).orderBy("line_no").first()
    assert out.time == dt.datetime(2016, 3, 1, 2, 43, 47)


def test_carry_forward_across_blocks(spark):
    rows = [("f", i, (i * 10 if i % 7 == 0 else None)) for i in range(1, 60)]
    rows += [("g", i, None) for i in range(1, 5)]
    df = spark.createDataFrame(rows, "seq string, pos int, v int")
    got = carry_forward(df, "v", ["seq"], "pos", out="c", block=5)
    want = df.withColumn("c", F.last("v", ignorenulls=True).over(
        Window.partitionBy("seq").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(got.collect()) == sorted(want.collect())


def test_rank_within_groups_matches_row_number(spark):
    rows = [(g, f"k{i % 13}", (i * 7) % 5) for g in ("a", "b") for i in range(300)]
    rows += [("c", "only", 1)]
    df = spark.createDataFrame(rows, "g string, key string, n long").repartition(7)
    order = [F.desc("n"), F.asc("key")]
    got = rank_within_groups(df, ["g"], order)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    pick = ["g", "rank", "n", "key"]
    # Equal (n, key) pairs may swap places; the ranks and keys per rank must agree.
    assert sorted(got.select(*pick).collect()) == sorted(want.select(*pick).collect())


# Made-up snapshot lines, including the malformed kinds the parser must quarantine.
SNAPS = [
    ("trends/keywords/k-1460649600000/part-00000", "rally\t3"),
    ("trends/keywords/k-1460649600000/part-00001", "rally\t2 "),
    ("trends/keywords/k-1460651400000/part-00000", "debate\t4"),
    ("trends/tweets/t-1460649600000/part-00000", "great\trally #vote\t5 "),
    ("trends/tweets/t-1460649600000/part-00000", "no count\t"),
    ("trends/tweets/t-1460649600000/part-00000", "no tab"),
    ("trends/tweets/t-1460649600000/part-00000", "bad\t1x"),
    ("trends/places/p-1460649600000/part-00000", ""),
]


def test_snapshot_parsing_and_quarantine(spark):
    valid, quarantine = split_snapshot_lines(spark.createDataFrame(SNAPS, SNAPSHOT_LINES))
    rows = sorted((r.kind, r.key, r.n) for r in valid.collect())
    assert rows == [("keywords", "debate", 4), ("keywords", "rally", 2), ("keywords", "rally", 3),
                    ("tweets", "great\trally #vote", 5)]
    assert quarantine.count() == 4
    hours = snapshot_hours(valid).where("kind = 'keywords'").collect()
    # 16:00 and 16:30 UTC snapshots add up in one hour.
    assert sorted((r.key, r.n) for r in hours) == [("debate", 4), ("rally", 5)]


def test_snapshot_and_log_files_round_trip(spark, scratch_dir):
    folder = f"{scratch_dir}/trends/keywords/k-1460649600000"
    spark.createDataFrame([("rally\t3",), ("vote\t1",)], "value string").coalesce(1) \
        .write.text(folder)
    lines = read_snapshot_lines(spark, f"{scratch_dir}/trends")
    valid, _ = split_snapshot_lines(lines)
    assert sorted((r.kind, r.key, r.n) for r in valid.collect()) == \
        [("keywords", "rally", 3), ("keywords", "vote", 1)]
    log_path = f"{scratch_dir}/logs"
    spark.createDataFrame([("\n".join(LOG),)], "value string").coalesce(1).write.text(log_path)
    read = read_log_lines(spark, log_path)
    assert [r.line for r in read.orderBy("line_no").collect()] == LOG
    assert R.parsed_log(read).count() == 3


def test_one_log_read_in_many_splits(spark, scratch_dir):
    texts = {"a.log": [f"line {i} " + "x" * (i % 90) for i in range(3000)] + ["", "last"], "b.log": ["", "one", ""], "c.log": []}
    for name, lines in texts.items():
        with open(f"{scratch_dir}/{name}", "w", newline="") as out:
            out.write("".join(line + ("\r\n" if i % 7 == 0 else "\n") for i, line in enumerate(lines)))
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, "4096")
        rows = read_log_lines(spark, scratch_dir).collect()
        assert spark.read.text(scratch_dir).rdd.getNumPartitions() > 20
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    for name, lines in texts.items():
        assert [r.line for r in sorted((r for r in rows if r.file_path.endswith(name)), key=lambda r: r.line_no)] == lines
        assert sorted(r.line_no for r in rows if r.file_path.endswith(name)) == list(range(1, len(lines) + 1))


def test_hour_reports_on_small_tables(spark, sf_small):
    peak = R.peak_hours(spark, sf_small).orderBy("rank").collect()
    assert [r.rank for r in peak] == list(range(1, len(peak) + 1))
    assert all(len(r.keywords) <= 10 and len(r.hashtags) <= 10 for r in peak)
    assert all(r.keywords == sorted(r.keywords, key=lambda s: (-s.n, s.key)) for r in peak)
    worst = R.most_negative_hours(spark, sf_small).orderBy("rank").collect()
    assert [r.sentiment for r in worst] == sorted(r.sentiment for r in worst)


def test_report_of_a_stream_from_a_folder_of_files_or_one_file(spark, scratch_dir):
    at = dt.datetime(2016, 4, 14, 10, 15)
    # Made-up tweets.
    rows = [(i, at, at, text, None, "en") for i, text in enumerate(["vale rally #vote", "Vale rally #vote", "cats #vote"])]
    for name, tweets in (("folder", rows), ("untracked", rows[2:])):
        spark.createDataFrame(tweets, TABLES["tweets"]).repartition(2).write.parquet(f"{scratch_dir}/{name}/tweets.parquet")
    part = spark.createDataFrame(rows, TABLES["tweets"]).coalesce(1)
    part.write.parquet(f"{scratch_dir}/parts")
    for name in ("folder", "file", "untracked"):
        spark.createDataFrame([("the",)], TABLES["stopword_lines"]).write.parquet(f"{scratch_dir}/{name}/stopword_lines.parquet")
        spark.createDataFrame([("good", 1)], TABLES["sentiment_words"]).write.parquet(f"{scratch_dir}/{name}/sentiment_words.parquet")
    shutil.copy(glob.glob(f"{scratch_dir}/parts/*.parquet")[0], f"{scratch_dir}/file/tweets.parquet")
    for name in ("folder", "file"):
        report = R.stream_rollup_report(spark, f"{scratch_dir}/{name}").collect()
        assert len(report) == 12 and {r.tweets for r in report} == {2}
        assert {tuple(map(tuple, r.hashtags)) for r in report} == {(("#vote", 2),)}
    assert R.stream_rollup_report(spark, f"{scratch_dir}/untracked").collect() == []
