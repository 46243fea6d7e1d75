"""Loading dump files, and values that do not belong in them."""

from pyspark.sql import functions as F

from trendloom.functions import text as T
from trendloom.functions.time import post_time
from trendloom.plans import posts as P
from trendloom.plans.loads import load_dumps
from trendloom.sources.snapshots import split_snapshot_lines


def test_files_loaded_one_by_one_give_the_same_table(spark, sf_small, scratch_dir):
    raw = spark.read.parquet(f"{sf_small}/posts.parquet")
    files = sorted(r[0] for r in raw.where("source_file like 'RC_2014-0%'").select("source_file").distinct().collect())[:3]
    raw = raw.where(F.col("source_file").isin(files))
    together = P.write_clean_posts(raw, f"{scratch_dir}/together")
    for file in [*files, files[0]]:
        single = P.write_clean_posts(raw.where(F.col("source_file") == file), f"{scratch_dir}/single")
    assert together.count() == raw.where(post_time("created_utc").isNotNull()).select("post_id").distinct().count()
    assert sorted(together.select("post_id", "body", "created_utc").collect()) == sorted(
        single.select("post_id", "body", "created_utc").collect())


POSTS = "post_id long, subreddit string, author string, body string, created_utc string, source_file string"
APRIL, MAY, JUNE = "1333324800", "1335916800", "1338595200"


def _dump(spark, file, *rows):
    return spark.createDataFrame([(i, "politics", "someone", body, time, file) for i, body, time in rows], POSTS)


def _ids(spark, out):
    return sorted((r.post_id, r.body, r.month) for r in P.read_clean_posts(spark, out).collect())


def test_a_post_that_returns_with_another_time_is_kept_once(spark, scratch_dir):
    load_dumps(_dump(spark, "RC_2012-04.json", (1, "a", APRIL), (2, "b", MAY)), scratch_dir)
    ledger = load_dumps(_dump(spark, "RC_2012-05.json", (1, "a", MAY), (3, "c", MAY), (3, "c", MAY), (4, "d", "None")), scratch_dir)
    assert _ids(spark, scratch_dir) == [(1, "a", 4), (2, "b", 5), (3, "c", 5)]
    assert sorted(tuple(r) for r in ledger.collect()) == [("RC_2012-04.json", 2, 0, 2, 0, 2), ("RC_2012-05.json", 4, 1, 1, 2, 3)]


def test_a_file_loaded_again_changes_only_what_was_corrected(spark, scratch_dir):
    april = _dump(spark, "RC_2012-04.json", (1, "a", APRIL), (2, "b", MAY), (5, "e", ""))
    load_dumps(april, scratch_dir)
    ledger = sorted(load_dumps(_dump(spark, "RC_2012-05.json", (3, "c", MAY)), scratch_dir).collect())
    before = _ids(spark, scratch_dir)
    assert sorted(load_dumps(april, scratch_dir).collect()) == ledger and _ids(spark, scratch_dir) == before
    # Corrected: the post of May now belongs to June, and the one without a time is gone.
    load_dumps(_dump(spark, "RC_2012-04.json", (1, "a", APRIL), (2, "b", JUNE)), scratch_dir)
    assert _ids(spark, scratch_dir) == [(1, "a", 4), (2, "b", 6), (3, "c", 5)]
    assert P.read_quarantine(spark, scratch_dir).count() == 0


def test_numbers_beyond_the_calendar_are_no_times(spark):
    rows = spark.createDataFrame([("99999999999999",), ("1335830400",), ("9" * 40,)], "raw string")
    assert [r[0] is None for r in rows.select(post_time("raw")).collect()] == [True, False, True]


def test_unicode_spaces_are_no_tokens(spark):
    row = spark.createDataFrame([("No break,　wide",)], "t string").select(T.tokens("t")).first()
    assert row[0] == ["No", "break", ",", "wide"]


def test_partitioned_snapshots_below_a_folder_named_trends(spark):
    path = "/data/trends/snapshots/kind=tweets/day=2016-03-01/window_ms=1456790400000/part-0"
    lines = spark.createDataFrame([(path, "a\t2"), ("trends/places/p-1456790400000/part-0", "b\t3")], "file_path string, line string")
    valid, _ = split_snapshot_lines(lines)
    assert sorted((r.kind, r.key, r.n, r.window_end is None) for r in valid.collect()) == [
        ("places", "b", 3, False), ("tweets", "a", 2, False)]
