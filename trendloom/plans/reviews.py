"""Classifier jobs: the review corpus and the labelled post texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from trendloom.functions import text as T
from trendloom.operators import naive_bayes as NB
from trendloom.operators.mentions import (
    candidate_names, entity_year_grid, fill_grid, in_community, mentioned, with_post_time,
)
from trendloom.plans.common import YEARS, job_dir, tables
from trendloom.session import checkpointed
from trendloom.sources.corpus import read_labeled_csv

REVIEW_TIE = "neg"
LABEL_TIE = 0

_WORDS_SQL = ("list_sort(list_distinct(regexp_extract_all(coalesce({t}, ''), "
              "'[\\p{{L}}\\p{{N}}_]+|[^\\p{{L}}\\p{{N}}_\\s]+')))")


def review_split_of(reviews: DataFrame) -> DataFrame:
    return NB.split_by_order(reviews, "category", [F.asc("file_id")])


def review_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic train/test split: the first three quarters of each category by file_id."""
    (reviews,) = tables(spark, data_dir, "reviews")
    return review_split_of(reviews.select("file_id", "category")).select(
        "file_id", "category", "split")


def _split_sql(source: str = "reviews", order: str = "file_id") -> str:
    return f"""sp AS (
  SELECT r.*, CASE WHEN row_number() OVER (PARTITION BY category ORDER BY {order})
                     <= floor(count(*) OVER (PARTITION BY category) * 3 / 4)
              THEN 'train' ELSE 'test' END AS split
  FROM {source} r)"""


_SPLIT_SQL = _split_sql()

REVIEW_SPLIT_SQL = f"WITH {_SPLIT_SQL}\nSELECT file_id, category, split FROM sp"


def review_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted set of distinct classifier words of each review."""
    (reviews,) = tables(spark, data_dir, "reviews")
    return reviews.select("file_id", "category", T.classifier_words("text").alias("words"))


REVIEW_WORD_SETS_SQL = f"SELECT file_id, category, {_WORDS_SQL.format(t='text')} AS words FROM reviews"


def segments(docs: DataFrame, text: str = "text", keep=("file_id", "category")) -> DataFrame:
    """Paragraph, sentence and token rows of each document.

    Carriage returns are removed; paragraphs are split at blank lines and
    sentences after a run of '.', '!' or '?' followed by white space.
    Paragraphs and sentences without tokens are dropped before numbering.
    """
    body = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "\r", "")
    paragraphs = F.filter(F.split(body, r"\n\s*\n"), lambda p: F.size(T.tokens(p)) > 0)
    per_para = docs.select(*keep, F.posexplode(paragraphs).alias("para_idx", "para"))
    sentences = F.filter(F.split(F.col("para"), r"(?<=[.!?])\s+"),
                         lambda s: F.size(T.tokens(s)) > 0)
    per_sent = per_para.select(*keep, "para_idx",
                               F.posexplode(sentences).alias("sent_idx", "sentence"))
    return per_sent.select(*keep, F.col("para_idx").cast("int"), F.col("sent_idx").cast("int"),
                           T.tokens("sentence").alias("tokens"))


def review_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review into paragraphs, sentences and tokens."""
    (reviews,) = tables(spark, data_dir, "reviews")
    return segments(reviews)


# -- review classifier -----------------------------------------------------

def _review_parts(spark: SparkSession, data_dir: str):
    (reviews,) = tables(spark, data_dir, "reviews")
    docs = review_split_of(reviews).withColumn("words", T.classifier_words("text"))
    categories = NB.categories_of(docs, "category")
    train_docs = docs.where(F.col("split") == "train")
    model = NB.train(train_docs, "category", "words", categories)
    return docs, model, categories


def train_review_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the review classifier, saving the model and the split it used."""
    docs, model, _ = _review_parts(spark, data_dir)
    out = job_dir(spark, "train_review_classifier")
    docs.select("file_id", "category", "split").write.mode("errorifexists").parquet(f"{out}/split")
    model.write.mode("errorifexists").parquet(f"{out}/model")
    return spark.read.parquet(f"{out}/model").select("category", "word", "docs", "log_prob")


def _train_sql(source: str = "reviews", order: str = "file_id") -> str:
    return f"""{_split_sql(source, order)},
docs AS (SELECT file_id, category, split, {_WORDS_SQL.format(t='text')} AS words FROM sp),
tr AS (SELECT * FROM docs WHERE split = 'train'),
cats AS (SELECT DISTINCT category FROM {source}),
dc AS (SELECT c.category, CAST(count(t.file_id) AS BIGINT) AS d_c
       FROM cats c LEFT JOIN tr t ON t.category = c.category GROUP BY c.category),
nn AS (SELECT sum(d_c) AS n FROM dc),
wd AS (SELECT category, w AS word, count(*) AS docs FROM (
         SELECT category, unnest(words) AS w FROM tr) GROUP BY ALL),
vocab AS (SELECT DISTINCT word FROM wd),
model AS (
  SELECT c.category, v.word, CAST(coalesce(wd.docs, 0) AS BIGINT) AS docs,
         ln((coalesce(wd.docs, 0) + 0.5) / (dc.d_c + 1)) AS log_prob
  FROM vocab v CROSS JOIN cats c JOIN dc ON dc.category = c.category
  LEFT JOIN wd ON wd.word = v.word AND wd.category = c.category
  UNION ALL
  SELECT dc.category, NULL, dc.d_c, ln((dc.d_c + 0.5) / (nn.n + 1)) FROM dc, nn)"""


_TRAIN_SQL = _train_sql()

TRAIN_REVIEW_CLASSIFIER_SQL = f"WITH {_TRAIN_SQL}\nSELECT * FROM model"

def _pred_sql(source: str = "reviews", order: str = "file_id", tie: str = "'neg'") -> str:
    return f"""{_train_sql(source, order)},
te AS (SELECT * FROM docs WHERE split = 'test'),
sc AS (
  SELECT te.file_id, c.category,
         (SELECT log_prob FROM model m WHERE m.word IS NULL AND m.category = c.category)
         + coalesce((SELECT sum(m.log_prob) FROM (SELECT unnest(te.words) AS w) x
                     JOIN model m ON m.word = x.w AND m.category = c.category), 0) AS score
  FROM te CROSS JOIN cats c),
pred AS (SELECT file_id, arg_max(category, (score, category = {tie})) AS predicted
         FROM sc GROUP BY file_id)"""


_PRED_SQL = _pred_sql()

REVIEW_PREDICTIONS_SQL = f"""WITH {_PRED_SQL}
SELECT te.file_id, te.category, p.predicted, p.predicted = te.category AS correct
FROM te JOIN pred p ON p.file_id = te.file_id
"""

REVIEW_CLASSIFIER_ACCURACY_SQL = f"""WITH {_PRED_SQL}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM tr) AS train_docs,
       CAST(count(te.file_id) AS BIGINT) AS test_docs,
       CAST(count(*) FILTER (WHERE p.predicted = te.category) AS BIGINT) AS correct,
       CASE WHEN count(te.file_id) > 0 THEN
         count(*) FILTER (WHERE p.predicted = te.category) / count(te.file_id) END::DOUBLE
         AS accuracy
FROM te JOIN pred p ON p.file_id = te.file_id
"""


def _predictions(docs: DataFrame, model: DataFrame, categories: list) -> DataFrame:
    test = docs.where(F.col("split") == "test")
    pred = NB.predict(test, model, "file_id", "category", "words", categories, REVIEW_TIE)
    return (test.select("file_id", "category").join(pred, "file_id")
            .withColumn("correct", F.col("predicted") == F.col("category")))


def review_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted category of every held-out review."""
    docs, model, categories = _review_parts(spark, data_dir)
    return _predictions(docs, model, categories)


def review_classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of the review classifier."""
    docs, model, categories = _review_parts(spark, data_dir)
    preds = _predictions(docs, model, categories)
    train_docs = docs.where(F.col("split") == "train").agg(
        F.count(F.lit(1)).alias("train_docs")).withColumn("k", F.lit(1))
    test = preds.agg(F.count(F.lit(1)).alias("test_docs"),
                     F.count_if("correct").alias("correct")).withColumn("k", F.lit(1))
    return train_docs.join(test, "k").select(
        F.col("train_docs").cast("bigint"), F.col("test_docs").cast("bigint"),
        F.col("correct").cast("bigint"),
        F.when(F.col("test_docs") > 0, F.col("correct") / F.col("test_docs"))
        .cast("double").alias("accuracy"))


def review_informative_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The words whose presence most separates the review categories."""
    _, model, _ = _review_parts(spark, data_dir)
    return NB.informative_words(model, "category", k, REVIEW_TIE).select(
        F.col("rank").cast("int"), "word", F.col("ratio").cast("double"), "favours")


REVIEW_INFORMATIVE_FEATURES_SQL = f"""WITH {_TRAIN_SQL},
p AS (SELECT m.word, m.category, (m.docs + 0.5) / (dc.d_c + 1) AS p
      FROM model m JOIN dc ON dc.category = m.category WHERE m.word IS NOT NULL),
r AS (SELECT word, max(p) / min(p) AS ratio, arg_max(category, (p, category = 'neg')) AS favours
      FROM p GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY ratio DESC, word) AS INTEGER) AS rank, word,
       ratio::DOUBLE AS ratio, favours
FROM r ORDER BY ratio DESC, word LIMIT 10
"""


# -- labelled posts --------------------------------------------------------

LABELED_SCHEMA = StructType([StructField("label", IntegerType()), StructField("text", StringType())])


def clean_labels(labeled: DataFrame) -> DataFrame:
    """Keep rows whose label is neither null nor NaN, with the label as an int."""
    ok = F.col("label").isNotNull() & ~F.isnan("label")
    return labeled.where(ok).select(F.col("label").cast("int").alias("label"), "text")


def clean_labeled_csv(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Read a labelled CSV export (quoted text may span lines) and write the clean rows."""
    clean_labels(read_labeled_csv(spark, path)).write.mode("errorifexists").parquet(out)
    return spark.read.schema(LABELED_SCHEMA).parquet(out)


def labeled_posts_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled texts without unlabelled rows, written as a table."""
    (labeled,) = tables(spark, data_dir, "labeled_posts")
    out = job_dir(spark, "labeled_posts_clean") + "/clean"
    clean_labels(labeled).write.mode("errorifexists").parquet(out)
    return spark.read.schema(LABELED_SCHEMA).parquet(out)


LABELED_POSTS_CLEAN_SQL = """
SELECT CAST(label AS INTEGER) AS label, text FROM labeled_posts
WHERE label IS NOT NULL AND NOT isnan(label)
"""


def labeled_post_classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review classifier trained and tested on labelled posts, with the majority rate."""
    (labeled,) = tables(spark, data_dir, "labeled_posts")
    rows = (clean_labels(labeled).withColumn("row_id", F.monotonically_increasing_id())
            .withColumn("words", T.classifier_words("text")))
    split = NB.split_by_order(rows, "label", [F.asc("text")])
    categories = NB.categories_of(split, "label")
    model = NB.train(split.where(F.col("split") == "train"), "label", "words", categories)
    test = split.where(F.col("split") == "test")
    pred = NB.predict(test, model, "row_id", "label", "words", categories, LABEL_TIE)
    scored = test.select("row_id", "label").join(pred, "row_id")
    per_class = test.groupBy("label").agg(F.count(F.lit(1)).alias("m"))
    k = F.lit(1).alias("k")
    train_rows = split.where(F.col("split") == "train").agg(
        F.count(F.lit(1)).alias("train_rows")).select(k, "*")
    totals = scored.agg(F.count(F.lit(1)).alias("test_rows"),
                        F.count_if(F.col("predicted") == F.col("label")).alias("correct")
                        ).select(k, "*")
    majority = per_class.agg(F.max("m").alias("m_max")).select(k, "*")
    return train_rows.join(totals, "k").join(majority, "k").select(
        F.col("train_rows").cast("bigint"), F.col("test_rows").cast("bigint"),
        F.col("correct").cast("bigint"),
        (F.col("correct") / F.col("test_rows")).cast("double").alias("accuracy"),
        (F.col("m_max") / F.col("test_rows")).cast("double").alias("majority_rate"))


LABELED_POST_CLASSIFIER_ACCURACY_SQL = f"""WITH lp AS (
  SELECT CAST(label AS INTEGER) AS category, text, row_number() OVER () AS file_id
  FROM labeled_posts WHERE label IS NOT NULL AND NOT isnan(label)),
{_pred_sql('lp', 'text', '0')},
pc AS (SELECT category, count(*) AS m FROM te GROUP BY category)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM tr) AS train_rows,
       CAST(count(te.file_id) AS BIGINT) AS test_rows,
       CAST(count(*) FILTER (WHERE p.predicted = te.category) AS BIGINT) AS correct,
       (count(*) FILTER (WHERE p.predicted = te.category) / count(te.file_id))::DOUBLE AS accuracy,
       ((SELECT max(m) FROM pc) / count(te.file_id))::DOUBLE AS majority_rate
FROM te JOIN pred p ON p.file_id = te.file_id
"""


# -- posts judged by a model of labelled texts -------------------------------

def classified_sentiment(posts: DataFrame, labeled: DataFrame, candidates: DataFrame) -> DataFrame:
    """Share of politics posts naming each candidate that the labelled texts' model finds positive.

    One row per candidate and year, with zero posts where there are none. Each post's words
    meet one number per word, how much it speaks for the positive label, and are summed.
    """
    training = labeled.where(F.col("label").isin(0.0, 1.0)).select(
        F.col("label").cast("int").alias("label"), T.classifier_words("text").alias("words"))
    model = checkpointed(NB.train(training, "label", "words", [0, 1]))
    sign = F.when(F.col("label") == 1, F.col("log_prob")).otherwise(-F.col("log_prob"))
    prior = model.where("word is null").agg(F.sum(sign)).first()[0]
    weights = model.where("word is not null").groupBy("word").agg(F.sum(sign).alias("weight"))
    found = F.filter(mentioned(F.col("body"), candidate_names(candidates)), lambda name: name.isNotNull())
    named = (with_post_time(posts.where(in_community("politics")).select("body", "created_utc"))
             .select(F.year("ts").alias("year"), found.alias("names"), T.classifier_words("body").alias("words"))
             .where((F.size("names") > 0) & F.col("year").between(*YEARS))
             .withColumn("row", F.monotonically_increasing_id()))
    judged = (named.select("row", "year", "names", F.explode("words").alias("word")).join(weights, "word", "left")
              .groupBy("row").agg(F.first("year").alias("year"), F.first("names").alias("names"),
                                  (F.coalesce(F.sum("weight"), F.lit(0.0)) + prior > 1e-9).alias("good")))
    counts = judged.select("year", F.explode("names").alias("candidate"), "good").groupBy("candidate", "year").agg(
        F.count("*").alias("posts"), F.count_if("good").alias("positive"))
    return fill_grid(counts, entity_year_grid(candidates, *YEARS), ["candidate", "year"], ["posts", "positive"]).withColumn(
        "share", F.when(F.col("posts") > 0, F.col("positive") / F.col("posts")))


def candidate_classified_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly share of positive posts per candidate, as judged by a model of the labelled texts."""
    return classified_sentiment(*tables(spark, data_dir, "posts", "labeled_posts", "candidates"))


CANDIDATE_CLASSIFIED_SENTIMENT_SQL = f"""
WITH docs AS (
  SELECT CAST(label AS INTEGER) AS label, {_WORDS_SQL.format(t='text')} AS words
  FROM labeled_posts WHERE label IN (0, 1)
), size AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS d1, count(*) FILTER (WHERE label = 0) AS d0 FROM docs
), weight AS (
  SELECT word, ln((count(*) FILTER (WHERE label = 1) + 0.5) / (any_value(d1) + 1))
    - ln((count(*) FILTER (WHERE label = 0) + 0.5) / (any_value(d0) + 1)) AS w
  FROM (SELECT label, unnest(words) AS word FROM docs), size GROUP BY word
), named AS (
  SELECT row_number() OVER () AS id, body, year(make_timestamp(CAST(created_utc AS BIGINT) * 1000000)) AS year
  FROM posts WHERE subreddit = 'politics' AND regexp_full_match(created_utc, '[0-9]{{1,12}}')
), judged AS (
  SELECT id, coalesce(sum(w), 0) + (SELECT ln(d1 + 0.5) - ln(d0 + 0.5) FROM size) > 1e-9 AS good
  FROM (SELECT id, unnest({_WORDS_SQL.format(t='body')}) AS word FROM named) LEFT JOIN weight USING (word) GROUP BY id
), hits AS (
  SELECT c.full_name AS candidate, n.year, j.good
  FROM named n JOIN judged j USING (id) JOIN (SELECT DISTINCT full_name FROM candidates) c ON contains(n.body, c.full_name)
), grid AS (
  SELECT full_name AS candidate, CAST(unnest(range(2007, 2016)) AS INTEGER) AS year FROM (SELECT DISTINCT full_name FROM candidates)
)
SELECT g.candidate, g.year, count(h.good) AS posts, count(*) FILTER (WHERE h.good) AS positive,
  CASE WHEN count(h.good) > 0 THEN count(*) FILTER (WHERE h.good) / count(h.good) END AS share
FROM grid g LEFT JOIN hits h ON h.candidate = g.candidate AND h.year = g.year GROUP BY g.candidate, g.year
"""
