"""Names from large tables, looked up by a join, against plain searches. All names are made up."""

import random
import re

from trendloom.operators.mentions import tag_listed_names, tag_mentions


def _found(df):
    return sorted((r.id, r.name) for r in df.select("id", "name").collect())


def test_two_hundred_thousand_names(spark):
    names = [f"{first} {last}" for first in ("Ann", "Bo", "Ännchen") for last in range(70_000)]
    texts = ["so Ann 12 met Bo 69999!", "Ännchen 7", "ann 5", "Bo", "", None, "xAnn 31 🙂 Bo 4"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, body string")
    table = spark.createDataFrame([(n,) for n in names], "full_name string")
    known = set(names)
    want = sorted((i, t[a:b]) for i, t in enumerate(texts) if t for a in range(len(t)) for b in range(a + 1, len(t) + 1)
                  if t[a:b] in known)
    assert _found(tag_listed_names(df, table)) == sorted(set(want))


def test_random_texts_in_all_modes(spark):
    rng = random.Random(4)

    def word(letters, low, high):
        return "".join(rng.choice(letters) for _ in range(rng.randint(low, high)))

    names = sorted({word("abB é.", 1, 4) for _ in range(60)})
    texts = [word("abBA é._1", 0, 14) for _ in range(150)]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, body string")
    table = spark.createDataFrame([(n,) for n in names] * 2 + [(None,), ("",)], "n string")
    for fold in (False, True):
        plain = tag_mentions(df, names, out_col="name", ignore_case=fold)
        assert _found(tag_listed_names(df, table, ignore_case=fold)) == _found(plain)
        flags = re.I if fold else 0
        want = [(i, n) for i, t in enumerate(texts) for n in names
                if re.search(rf"(?<![A-Za-z0-9_]){re.escape(n)}(?![A-Za-z0-9_])", t, flags)]
        assert _found(tag_listed_names(df, table, ignore_case=fold, whole_words=True)) == sorted(want)


def test_no_names_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "Ann Ann"), (1, "Ann Ann")], "id int, body string")
    assert _found(tag_listed_names(df, spark.createDataFrame([], "n string"))) == []
    assert _found(tag_listed_names(df, spark.createDataFrame([("Ann",)], "n string"))) == [(1, "Ann")] * 2
