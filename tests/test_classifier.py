"""Naive Bayes on a hand-sized corpus, segments, splits and the user-model hooks."""

import math

from pyspark.sql import functions as F

from trendloom.functions import text as T
from trendloom.operators import naive_bayes as NB
from trendloom.operators.models import batch_scorer, batch_tagger
from trendloom.plans.reviews import segments


def docs(spark, rows):
    df = spark.createDataFrame(rows, "file_id string, category string, text string")
    return df.withColumn("words", T.classifier_words("text"))


# A made-up four-document training corpus.
TRAIN = [("p1", "pos", "good fun"), ("p2", "pos", "good"),
         ("n1", "neg", "bad"), ("n2", "neg", "bad fun")]


def test_model_probabilities(spark):
    model = NB.train(docs(spark, TRAIN), "category", "words", ["neg", "pos"])
    lp = {(r.category, r.word): r.log_prob for r in model.collect()}
    assert math.isclose(math.exp(lp[("pos", "good")]), 2.5 / 3)
    assert math.isclose(math.exp(lp[("neg", "good")]), 0.5 / 3)
    assert math.isclose(math.exp(lp[("pos", None)]), 2.5 / 5)
    assert model.where("word IS NOT NULL").count() == 6  # 3 words x 2 categories


def test_predict_and_informative_words(spark):
    model = NB.train(docs(spark, TRAIN), "category", "words", ["neg", "pos"])
    test = docs(spark, [("t1", None, "good fun"), ("t2", None, ""), ("t3", None, "unseen")])
    pred = {r.file_id: r.predicted for r in
            NB.predict(test, model, "file_id", "category", "words", ["neg", "pos"], "neg").collect()}
    assert pred == {"t1": "pos", "t2": "neg", "t3": "neg"}  # equal priors tie to neg
    feats = {r.word: (r.ratio, r.favours) for r in NB.informative_words(model, "category", 10, "neg")
             .collect()}
    assert math.isclose(feats["good"][0], 5.0) and feats["good"][1] == "pos"
    assert math.isclose(feats["bad"][0], 5.0) and feats["bad"][1] == "neg"
    assert math.isclose(feats["fun"][0], 1.0) and feats["fun"][1] == "neg"


def test_split_by_order_three_quarters(spark):
    rows = [(f"f{i:02d}", "pos" if i % 3 else "neg", "x") for i in range(30)]
    split = NB.split_by_order(docs(spark, rows), "category", [F.asc("file_id")]).collect()
    for cat in ("pos", "neg"):
        mine = sorted((r.file_id, r.split) for r in split if r.category == cat)
        cut = (3 * len(mine)) // 4
        assert [s for _, s in mine] == ["train"] * cut + ["test"] * (len(mine) - cut)


def test_segments_skip_empty_pieces(spark):
    # A made-up two-paragraph review with a blank-only paragraph between.
    text = "Great film. Loved it!\r\n\r\n   \n\nBad ending... really? yes"
    df = spark.createDataFrame([("d1", "pos", text)], "file_id string, category string, text string")
    rows = segments(df).orderBy("para_idx", "sent_idx").collect()
    got = [(r.para_idx, r.sent_idx, r.tokens) for r in rows]
    assert got == [(0, 0, ["Great", "film", "."]), (0, 1, ["Loved", "it", "!"]),
                   (1, 0, ["Bad", "ending", ".", ".", "."]), (1, 1, ["really", "?"]),
                   (1, 2, ["yes"])]


def test_batch_scorer_builds_once_and_handles_errors(spark):
    df = spark.createDataFrame([("good",), ("bad",), (None,)], "text string")

    def factory():
        def score(texts):
            return [None if t is None else (1.0 if t == "good" else -1.0) for t in texts]
        return score

    got = {r.text: r.score for r in batch_scorer(df, "text", factory).collect()}
    assert got == {"good": 1.0, "bad": -1.0, None: None}

    def broken():
        def score(texts):
            raise RuntimeError("scorer down")
        return score

    assert batch_scorer(df, "text", broken).where("score IS NULL").count() == 3


def test_batch_tagger(spark):
    df = spark.createDataFrame([("a b",)], "text string")
    out = batch_tagger(df, "text", lambda: (lambda t: [(w, "NN") for w in t.split()])).first()
    assert [(p.token, p.tag) for p in out.pos] == [("a", "NN"), ("b", "NN")]


def test_split_by_hash_is_stable_and_keeps_copies_together(spark):
    docs = spark.range(8000).selectExpr("id", "if(id % 50 = 0, null, concat('text ', id div 2)) AS text")
    whole = {r.id: (r.text, r.split) for r in NB.split_by_hash(docs, ["text"]).collect()}
    part = {r.id: (r.text, r.split) for r in NB.split_by_hash(docs.where("id % 3 = 0").repartition(5), ["text"]).collect()}
    assert all(whole[i] == row for i, row in part.items())
    assert len(set(whole.values())) == len({text for text, _ in whole.values()})
    assert 0.72 < sum(split == "train" for _, split in whole.values()) / len(whole) < 0.78
    assert "Exchange" not in NB.split_by_hash(docs, ["text"])._jdf.queryExecution().executedPlan().toString()


def test_scores_that_differ_by_rounding_are_equal(spark):
    model = spark.createDataFrame(
        [("pos", None, 1, 0.0), ("neg", None, 1, 0.0), ("pos", "a", 1, -0.6), ("neg", "a", 1, -0.6000000000000001),
         ("pos", "b", 1, -0.5), ("neg", "b", 1, -0.6)], "category string, word string, docs long, log_prob double")
    rows = spark.createDataFrame([(1, ["a"]), (2, ["b"]), (3, [])], "id int, words array<string>")
    for tie in ("neg", "pos"):
        got = dict(NB.predict(rows, model, "id", "category", "words", ["neg", "pos"], tie).collect())
        assert got == {1: tie, 2: "pos", 3: tie}
