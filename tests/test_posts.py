"""Post jobs on small hand-built tables: time rules, mentions, repeats, communities."""

import glob
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trendloom.operators.mentions import in_community, tag_mentions
from trendloom.operators.ranking import top_k, top_k_per_group
from trendloom.plans import posts as P
from trendloom.schemas import CANDIDATES, POSTS

NEW_YEAR_2015 = "1420070400"  # exactly 2015-01-01 00:00:00 UTC
MID_2015 = "1425168000"
MID_2012 = "1333238400"

# Made-up posts exercising the edge cases of the time and mention rules.
ROWS = [
    (1, "politics", "a", "Rowan Vale is running", NEW_YEAR_2015, "RC_2015-01.json"),
    (2, "politics", "b", "Rowan Vale and Caspian Holt debate", MID_2015, "RC_2015-03.json"),
    (2, "politics", "b", "Rowan Vale and Caspian Holt debate", MID_2015, "RC_2015-03.json"),
    (3, "politics", "c", "rowan VALE again", MID_2012, "RC_2012-04.json"),
    (4, "ukpolitics", "d", "Rowan Vale abroad", MID_2015, "RC_2015-03.json"),
    (5, "politics", "[deleted]", "Rowan Valentine and Caspian Holt", MID_2012, "RC_2012-04.json"),
    (6, "politics", None, "Caspian Holt", None, "RC_2012-05.json"),
    (7, "politics", "e", "Caspian Holt", "None", "RC_2012-05.json"),
    (8, "Politics_Memes", "f", None, "", "RC_2012-05.json"),
]
CANDS = [(1, "Rowan Vale", "Lanterns"), (2, "Caspian Holt", "Lanterns"), (3, "Nobody Here", "X")]


@pytest.fixture
def posts(spark):
    return spark.createDataFrame(ROWS, POSTS)


@pytest.fixture
def cands(spark):
    return spark.createDataFrame(CANDS, CANDIDATES)


def as_dict(df, key, value):
    return {tuple(r[k] for k in key) if isinstance(key, tuple) else r[key]: r[value]
            for r in df.collect()}


def test_yearly_volume_rules(spark, posts, cands):
    vol = P.yearly_volume(posts, cands)
    assert vol.count() == 3 * 9
    got = as_dict(vol, ("candidate", "year"), "posts")
    # The new-year post belongs to 2015; the repeated row counts twice;
    # "Rowan Valentine" names Rowan Vale; untimed rows fall in no year.
    assert got[("Rowan Vale", 2015)] == 3
    assert got[("Rowan Vale", 2012)] == 1
    assert got[("Caspian Holt", 2015)] == 2
    assert got[("Caspian Holt", 2012)] == 1
    assert got[("Nobody Here", 2012)] == 0
    assert sum(got.values()) == 7


def test_community_filters(spark, posts):
    exact = posts.where(in_community("politics")).count()
    contains = posts.where(in_community("politics", match="contains")).count()
    assert exact == 7
    assert contains == 8  # ukpolitics, not Politics_Memes
    assert posts.where(in_community("politics", match="contains", ignore_case=True)).count() == 9


def test_tag_mentions_case_sensitive_substring(spark, posts):
    tagged = tag_mentions(posts, ["Rowan Vale", "Caspian Holt"])
    per_post = tagged.groupBy("post_id").agg(F.count(F.lit(1)).alias("n"))
    got = as_dict(per_post, "post_id", "n")
    assert got[2] == 4  # two names, row repeated
    assert 3 not in got  # lower-case mention does not count
    assert got[5] == 2


def test_top_k_ties_by_key(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "k string, n long")
    rows = top_k(df, [F.desc("n"), F.asc("k")], 3).collect()
    assert [(r.rank, r.k) for r in rows] == [(1, "c"), (2, "a"), (3, "b")]
    grouped = spark.createDataFrame([("x", "b", 2), ("x", "a", 2), ("y", "c", 1)],
                                    "g string, k string, n long")
    ranked = top_k_per_group(grouped, ["g"], [F.desc("n"), F.asc("k")], 1).collect()
    assert sorted((r.g, r.k) for r in ranked) == [("x", "a"), ("y", "c")]


def test_monthly_growth_fills_empty_months(spark, posts):
    growth = P.monthly_growth(posts).orderBy("month").collect()
    months = [(r.month.isoformat(), r.posts) for r in growth]
    assert months[0] == ("2012-04-01", 2)
    assert months[-1] == ("2015-03-01", 2)
    assert len(months) == 36
    assert growth[0].prev_posts is None and growth[0].growth is None
    assert growth[1].posts == 0 and growth[1].growth == -1.0
    assert growth[2].growth is None  # previous month empty


def test_clean_posts_quarantines_and_dedups(spark, posts):
    clean, quarantine = P.clean_posts(posts)
    assert sorted(r.post_id for r in clean.collect()) == [1, 2, 3, 4, 5]
    assert quarantine.count() == 3
    row = clean.where("post_id = 1").first()
    assert (row.year, row.month) == (2015, 1)


def test_ingest_rerun_gives_same_table(spark, posts, scratch_dir):
    first = P.write_clean_posts(posts, scratch_dir)
    n1 = sorted(map(tuple, first.collect()))
    second = P.write_clean_posts(posts, scratch_dir)
    assert sorted(map(tuple, second.collect())) == n1


def test_a_period_of_the_export_skips_files(spark, sf_mid, scratch_dir):
    path, start, end = f"{scratch_dir}/politics", datetime(2012, 3, 1), datetime(2012, 4, 1, tzinfo=timezone.utc)
    everything = P.write_politics_subset(spark.read.parquet(f"{sf_mid}/posts.parquet").repartition(4), path)
    part = P.read_politics_subset(spark, path, start, end)
    lo, hi = (int(t.replace(tzinfo=timezone.utc).timestamp()) for t in (start, end))
    want = everything.where(f"created_utc >= {lo} and created_utc < {hi}")
    assert part.count() == want.count() > 0 and part.exceptAll(want).count() == 0
    length = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = P.read_politics_subset(spark, path, start, end)._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.maxMetadataStringLength", length)
    assert f"GreaterThanOrEqual(created_utc,{lo})" in plan and f"LessThan(created_utc,{hi})" in plan
    assert "PartitionFilters: [isnotnull(year" in plan
    spans = []
    for file in glob.glob(f"{path}/year=*[0-9]/*.parquet"):
        meta = pq.read_metadata(file)
        stats = [meta.row_group(g).column(3).statistics for g in range(meta.num_row_groups)]
        spans.append((min(s.min for s in stats), max(s.max for s in stats)))
    spans.sort()
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
