"""Line de-duplication on made-up lines, against a search of every run in every earlier place."""

import random

import pytest

from trendloom.llm.line_dedup import drop_repeated_runs, line_report


def expected_lines(texts: dict[int, str], guarantee: int) -> dict[int, list[str]]:
    """Lines that stay: those in no run of enough words that lies earlier as a whole."""
    split = {i: [(k, " ".join(line.split())) for k, line in enumerate(t.split("\n")) if line.split()] for i, t in texts.items()}
    places: dict = {}
    for doc, lines in sorted(split.items()):
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[a:b])
                if sum(len(line.split()) for line in run) >= guarantee:
                    places.setdefault(run, []).append((doc, a, b))
    gone = {doc: set() for doc in texts}
    for found in places.values():
        first, _, end = found[0]
        for doc, a, b in found[1:]:
            if doc != first or a >= end:
                gone[doc] |= set(range(split[doc][a][0], split[doc][b - 1][0] + 1))
    return {doc: [line for k, line in enumerate(t.split("\n")) if k not in gone[doc]] for doc, t in texts.items()}


@pytest.mark.parametrize("noise,guarantee", [(25, 50), (6, 12)])
def test_random_lines(spark, noise, guarantee):
    rng = random.Random(guarantee)
    lines = [" ".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, guarantee // 3))) for _ in range(12)] + ["", " \t"]
    texts = {i: "\n".join(rng.choices(lines[:4 + i % 11], k=rng.randint(1, 14))) for i in range(150)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    left = {r.doc_id: r.text.split("\n") if r.n_removed < r.n_lines else [] for r in line_report(docs, "doc_id", noise, guarantee).collect()}
    expected = expected_lines(texts, guarantee)
    assert left == expected and sum(len(v) for v in left.values()) < sum(t.count("\n") + 1 for t in texts.values())


def test_halves_from_two_places_stay(spark):
    """Twenty words from one text before the shared ones, twenty from another behind: no run is repeated."""
    def line(name: str, n: int) -> str:
        return " ".join(f"{name}{i}" for i in range(n))

    texts = [f"{line('a', 20)}\n{line('m', 26)}\n{line('x', 20)}", f"{line('y', 20)}\n{line('m', 26)}\n{line('b', 20)}",
             f"{line('a', 20)}\n{line('m', 26)}\n{line('b', 20)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.n_removed for r in line_report(docs).collect()} == {0}


def test_equal_rows_and_clashing_names(spark):
    rows = [(1, "one text", 1, 2, 3), (1, "one text", 1, 2, 3), (1, "other text", 1, 2, 3), (None, None, 1, 2, 3), (None, None, 1, 2, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, own int, kept_lines int")
    left = drop_repeated_runs(docs)
    assert left.columns == docs.columns
    assert sorted(map(repr, (tuple(r) for r in left.collect()))) == sorted(map(repr, {rows[0], rows[2], rows[3]}))
