"""Readers and writers round trip through fresh folders."""

import json

import pytest
from pyspark.sql import functions as F

from trendloom.plans.common import export_csv
from trendloom.plans.posts import VOLUME_SCHEMA
from trendloom.sources.corpus import read_corpus, read_labeled_csv, write_labeled_csv
from trendloom.sources.dumps import dump_paths, read_dumps


def write_dump(folder, name, lines):
    path = f"{folder}/{name}"
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


# Made-up dump lines, one of them deliberately broken JSON.
GOOD = [json.dumps({"post_id": 1, "subreddit": "politics", "author": "a",
                    "body": "Rowan Vale", "created_utc": "1333238400"}),
        "",
        json.dumps({"post_id": 2, "subreddit": "news", "author": "b",
                    "body": "x", "created_utc": 1333238401})]
BROKEN = '{"post_id": 3, "subreddit": "politics", "body": "cut off'


def test_dumps_quarantine_and_failfast(spark, scratch_dir):
    write_dump(scratch_dir, "RC_2012-04.json", GOOD + [BROKEN])
    write_dump(scratch_dir, "RC_2012-05.json", GOOD[:1])
    paths = dump_paths(scratch_dir, ["2012-04", "2012-05"])
    good, bad = read_dumps(spark, paths, mode="QUARANTINE")
    rows = sorted((r.post_id, r.created_utc, r.source_file) for r in good.collect())
    assert rows == [(1, "1333238400", "RC_2012-04.json"), (1, "1333238400", "RC_2012-05.json"),
                    (2, "1333238401", "RC_2012-04.json")]
    assert [r.source_file for r in bad.collect()] == ["RC_2012-04.json"]
    failing, _ = read_dumps(spark, paths, mode="FAILFAST")
    with pytest.raises(Exception):
        failing.collect()


def test_labeled_csv_round_trip(spark, scratch_dir):
    # Made-up labelled texts with quotes, commas and line breaks.
    rows = [(1.0, 'He said "vote", then\nleft'), (0.0, "plain"), (None, "no label"),
            (float("nan"), " edge spaces ")]
    df = spark.createDataFrame(rows, "label double, text string")
    write_labeled_csv(df, f"{scratch_dir}/labeled")
    back = read_labeled_csv(spark, f"{scratch_dir}/labeled")
    got = sorted((str(r.label), r.text) for r in back.collect())
    assert got == sorted((str(r[0]), r[1]) for r in rows)


def test_export_csv_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([("Rowan, Vale", 2015, 3), ('Say "hi"', 2014, 0)],
                               "candidate string, year int, posts long")
    back = export_csv(df, f"{scratch_dir}/v.csv", VOLUME_SCHEMA, order=["year"])
    assert sorted(back.collect()) == sorted(df.collect())


def test_corpus_reader(spark, scratch_dir):
    for cat, name, text in [("pos", "cv1.txt", "Good.\n\nFun!"), ("neg", "cv2.txt", "Bad.")]:
        import os
        os.makedirs(f"{scratch_dir}/corpus/{cat}", exist_ok=True)
        with open(f"{scratch_dir}/corpus/{cat}/{name}", "w") as fh:
            fh.write(text)
    rows = sorted(tuple(r) for r in read_corpus(spark, f"{scratch_dir}/corpus").collect())
    assert rows == [("neg/cv2.txt", "neg", "Bad."), ("pos/cv1.txt", "pos", "Good.\n\nFun!")]


def test_politics_subset_prunes_by_time(spark, sf_small, scratch_dir):
    from trendloom.plans.posts import write_politics_subset
    posts = spark.read.parquet(f"{sf_small}/posts.parquet")
    subset = write_politics_subset(posts, f"{scratch_dir}/politics")
    plan = subset.where(F.col("created_utc") >= 1420070400)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_utc), GreaterThanOrEqual(created_utc,1420070400)]" \
        in plan
    assert subset.where(F.col("year").isNull()).count() == \
        posts.where("subreddit = 'politics' AND NOT (created_utc RLIKE '^[0-9]+$')"
                    " OR subreddit = 'politics' AND created_utc IS NULL").count()


def test_ingest_json_dumps_quarantines_malformed(spark, scratch_dir):
    from trendloom.plans.posts import ingest_json_dumps
    path = write_dump(scratch_dir, "RC_2012-04.json", GOOD + [BROKEN])
    clean = ingest_json_dumps(spark, [path], f"{scratch_dir}/out")
    assert sorted(r.post_id for r in clean.collect()) == [1, 2]
    assert spark.read.parquet(f"{scratch_dir}/out/_malformed").count() == 1


def test_clean_labeled_csv(spark, scratch_dir):
    from trendloom.plans.reviews import clean_labeled_csv
    # Made-up labelled texts; one label is missing and one is NaN.
    rows = [(1.0, 'a "quoted"\nline'), (None, "x"), (float("nan"), "y"), (0.0, "b")]
    write_labeled_csv(spark.createDataFrame(rows, "label double, text string"),
                      f"{scratch_dir}/in")
    clean = clean_labeled_csv(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert sorted(tuple(r) for r in clean.collect()) == [(0, "b"), (1, 'a "quoted"\nline')]
