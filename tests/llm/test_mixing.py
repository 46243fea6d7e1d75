"""Source mixing: targets by weight, and copies that add up to them."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from trendloom.llm.mixing import mix_sources, n_words, repeat_rows

SCHEMA = "doc_id long, source string, size long, target string, place int"


@pytest.fixture(scope="module")
def docs(spark):
    """A source with most of the rows, a tiny one, null as a source, a null size, repeated rows and ids."""
    rows = [(i, "big", 1 + i % 97) for i in range(3000)] + [(i, "small", 40) for i in range(5)]
    rows += [(i, None, 10 + i % 7) for i in range(800)] + [(7, "zero", 0), (8, "zero", None), (None, "big", 5), (1, "big", 2)]
    return spark.createDataFrame([(*r, "own column", 1) for r in rows], SCHEMA)


def expected_targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2.0) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), share * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not above:
            return target | {s: weight[s] * level for s in open_}
        target |= {s: most * sizes[s] for s in above}
        left -= sum(target[s] for s in above)
        open_ -= above
    return target


def test_mix(docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count() and set(rows[0].asDict()) == {*docs.columns, "source_size", "copies"}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r["size"] or 0
        taken[r.source] += (r["size"] or 0) * r.copies
        target[r.source] = r.target
        assert r.copies in (0, 1, 2)
    assert target == pytest.approx(expected_targets(sizes))
    assert all(r.source_size == sizes[r.source] for r in rows)
    assert all(abs(taken[s] - target[s]) <= 2 * 97 for s in sizes)
    assert sorted(map(repr, mix_sources(docs.repartition(7)).collect())) == sorted(map(repr, rows))
    assert repeat_rows(mix_sources(docs)).count() == sum(r.copies for r in rows)


def test_no_rows_and_words(spark, docs):
    assert mix_sources(docs.limit(0)).count() == 0
    texts = spark.createDataFrame([(None,), ("",), (" a\tb c\n\nd ",)], "text string")
    assert [r[0] for r in texts.select(n_words("text")).collect()] == [0, 0, 3]
    only_empty = docs.withColumn("size", F.lit(0))
    assert mix_sources(only_empty).where("target != 0 or copies != 0").count() == 0
