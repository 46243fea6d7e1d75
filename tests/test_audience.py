"""Community advice and candidate audiences on posts made up for the tests."""

import math

from trendloom.plans.audience import recommend_communities, similar_communities, yearly_choices
from trendloom.schemas import POSTS


def _posts(spark, pairs):
    return spark.createDataFrame([(i, sub, author, "", "1", "f") for i, (author, sub) in enumerate(pairs)], POSTS)


def test_scores_by_hand_and_repeated_rows(spark):
    pairs = [("ann", "a"), ("ann", "b"), ("bob", "a"), ("bob", "b"), ("bob", "c"), ("cy", "c"), ("dee", "d"),
             (None, "a"), (None, "d"), ("[deleted]", "a"), ("[deleted]", "d")]
    want = [("ann", 1, "c", round(2 / math.sqrt(2 * 2), 9)), ("cy", 1, "a", 0.5), ("cy", 2, "b", 0.5)]
    for rows in (pairs, pairs * 3):
        assert sorted(tuple(r) for r in recommend_communities(_posts(spark, rows)).collect()) == want


def test_only_the_best_are_kept_and_empty_tables_give_none(spark):
    pairs = [("all", f"s{i}") for i in range(9)] + [("one", "s0")]
    got = recommend_communities(_posts(spark, pairs)).orderBy("rank").collect()
    assert [(r.author, r["rank"], r.subreddit) for r in got] == [("one", i, f"s{i}") for i in range(1, 6)]
    assert recommend_communities(_posts(spark, [])).count() == 0


def test_the_choice_of_a_year_counts_distinct_posts(spark):
    rows = [("ann", 2010, "B", 1), ("ann", 2010, "B", 1), ("ann", 2010, "A", 1), ("ann", 2011, "B", 2),
            ("ann", 2011, "B", 3), ("ann", 2011, "A", 2)]
    mentions = spark.createDataFrame(rows, "author string, year int, candidate string, post_id long")
    assert sorted(tuple(r) for r in yearly_choices(mentions).collect()) == [("ann", 2010, "A"), ("ann", 2011, "B")]


def test_texts_are_not_shuffled_to_meet_few_names(spark, monkeypatch):
    from trendloom.operators import mentions
    texts = spark.createDataFrame([(1, "see r2 and a-b, not ab"), (2, None)], "post_id long, body string")
    names = spark.createDataFrame([("r2",), ("a-b",), ("a",), ("ab",), (None,)], "name string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    found = {}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        for most in (100, 2):
            monkeypatch.setattr(mentions, "NAMES_HELD", most)
            tagged = mentions.tag_listed_names(texts, names, whole_words=True)
            plan = tagged._jdf.queryExecution().executedPlan().toString()
            found[most] = "BroadcastHashJoin" in plan, sorted((r.post_id, r.name) for r in tagged.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    want = [(1, "a"), (1, "a-b"), (1, "ab"), (1, "r2")]
    assert found == {100: (True, want), 2: (False, want)}


def test_similarities_are_whole_parts_of_one(spark):
    profiles = spark.createDataFrame([("p", ["a", "b"], 2), ("q", ["a"], 1), ("r", ["b", "c"], 1)],
                                     "profile string, communities array<string>, users long")
    found = {(r.community, r.other): r.similarity for r in similar_communities(profiles).collect()}
    parts = {("a", "b"): 2 / 3, ("b", "c"): 1 / 3**0.5}
    assert found == {pair: round(x * 10**14) for (a, b), x in parts.items() for pair in ((a, b), (b, a))}
