"""Presence-feature Naive Bayes as DataFrame joins and aggregates.

The model is a table with one row per (category, word) holding the number
of training documents of that category containing the word and
ln P(word | category), plus one prior row per category (word null) holding
the category's document count and ln P(category):

    P(c)     = (d(c) + 0.5) / (N + 1)
    P(w | c) = (d(w, c) + 0.5) / (d(c) + 1)

A document's score for c is ln P(c) plus ln P(w | c) over its distinct words
seen in training; words never seen are ignored. Training is one explode and
one aggregate; prediction is one join of the documents' words to the model
and one aggregate per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.lexicon import bounded_rows
from trendloom.operators.ranking import top_k
from trendloom.operators.sequence import rank_within_groups

MAX_CATEGORIES = 1_000

# Scores this close differ only by the order in which their logarithms were added.
EQUAL_SCORES = 1e-9


def split_by_order(docs: DataFrame, category: str, order: list[Column],
                   train_fraction: tuple[int, int] = (3, 4)) -> DataFrame:
    """Add split = 'train' for the first floor(a*m/b) of each category's m rows, else 'test'.

    The position inside a category comes from a distributed ranking, so a
    category holding most of the rows is still spread over many tasks.
    """
    a, b = train_fraction
    categories_of(docs, category)  # proves the per-category table below is small
    ranked = rank_within_groups(docs, [category], order, "_pos")
    sizes = docs.groupBy(category).agg(F.count(F.lit(1)).alias("_m"))
    cut = F.floor(F.col("_m") * a / b)
    return (ranked.join(F.broadcast(sizes), category)
            .withColumn("split", F.when(F.col("_pos") <= cut, F.lit("train"))
                        .otherwise(F.lit("test")))
            .drop("_pos", "_m"))


def split_by_hash(docs: DataFrame, keys: list[str], train_fraction: tuple[int, int] = (3, 4)) -> DataFrame:
    """Add split = 'train' for about a/b of the rows, chosen by a hash of their ``keys``, else 'test'.

    Needs no sort and no shuffle. A row keeps its side when others come or go, and rows with
    equal keys are on the same side: split by the text to keep its copies out of the test.
    Null keys count as a value of their own. For exact shares use ``split_by_order``.
    """
    a, b = train_fraction
    # A hash skips nulls, so each key goes with whether it is there.
    place = F.pmod(F.xxhash64(*[c for key in keys for c in (F.col(key), F.col(key).isNull())]), F.lit(1_000_003))
    return docs.withColumn("split", F.when(place * b < 1_000_003 * a, F.lit("train")).otherwise(F.lit("test")))


def categories_of(docs: DataFrame, category: str) -> list:
    """The distinct categories, after a check that there are few of them."""
    rows = bounded_rows(docs.select(category).where(F.col(category).isNotNull()).distinct(),
                        MAX_CATEGORIES)
    return sorted(r[0] for r in rows)


def _per_category(df: DataFrame, category: str, categories: list, keep: list[str]) -> DataFrame:
    """Each row of ``df`` once per category, from a literal array (no cross join)."""
    cats = F.array(*[F.lit(c) for c in categories])
    return df.select(*keep, F.explode(cats).alias(category))


def train(docs: DataFrame, category: str, words: str, categories: list) -> DataFrame:
    """The model table (category, word, docs, log_prob) from training documents.

    ``words`` holds each document's distinct words. Every training word gets
    a row for every category, with docs = 0 where it never occurs.
    """
    per_cat = docs.groupBy(category).agg(F.count(F.lit(1)).alias("d_c"))
    cat_rows = _per_category(docs.sparkSession.range(1), category, categories, [])
    priors = (cat_rows.join(per_cat, category, "left")
              .withColumn("d_c", F.coalesce("d_c", F.lit(0)).cast("bigint"))
              # One row per category: an unpartitioned window over a handful of rows.
              .withColumn("_n", F.sum("d_c").over(Window.partitionBy())))
    word_docs = (docs.select(category, F.explode(words).alias("word"))
                 .groupBy("word", category).agg(F.count(F.lit(1)).alias("docs")))
    grid = _per_category(word_docs.select("word").distinct(), category, categories, ["word"])
    likelihood = (grid.join(word_docs, ["word", category], "left")
                  .join(F.broadcast(priors.select(category, "d_c")), category)
                  .select(category, "word",
                          F.coalesce("docs", F.lit(0)).cast("bigint").alias("docs"),
                          F.log((F.coalesce("docs", F.lit(0)) + 0.5) / (F.col("d_c") + 1))
                          .alias("log_prob")))
    prior_rows = priors.select(category, F.lit(None).cast("string").alias("word"),
                               F.col("d_c").alias("docs"),
                               F.log((F.col("d_c") + 0.5) / (F.col("_n") + 1)).alias("log_prob"))
    return likelihood.unionByName(prior_rows)


def score(docs: DataFrame, model: DataFrame, key: str, category: str, words: str,
          categories: list) -> DataFrame:
    """(key, category, score) for every document and category."""
    priors = model.where(F.col("word").isNull()).select(category, F.col("log_prob").alias("prior"))
    likelihood = model.where(F.col("word").isNotNull()).select("word", category, "log_prob")
    doc_words = docs.select(key, F.explode(words).alias("word"))
    sums = (doc_words.join(likelihood, "word")
            .groupBy(key, category).agg(F.sum("log_prob").alias("_lp")))
    per_cat = _per_category(docs, category, categories, [key])
    return (per_cat.join(F.broadcast(priors), category)
            .join(sums, [key, category], "left")
            .select(key, category, (F.col("prior") + F.coalesce("_lp", F.lit(0.0))).alias("score")))


def predict(docs: DataFrame, model: DataFrame, key: str, category: str, words: str,
            categories: list, tie) -> DataFrame:
    """(key, predicted): the best-scoring category; ``tie`` wins equal scores.

    Logarithms are added in any order, so scores within ``EQUAL_SCORES`` count as equal.
    """
    scores = score(docs, model, key, category, words, categories)
    best = scores.groupBy(key).agg(
        F.max_by(category, F.struct("score", category)).alias("best"), F.max("score").alias("score"),
        F.max(F.when(F.col(category) == F.lit(tie), F.col("score"))).alias("tie_score"))
    ties = F.col("tie_score") >= F.col("score") - EQUAL_SCORES
    return best.select(key, F.when(ties, F.lit(tie)).otherwise(F.col("best")).alias("predicted"))


def informative_words(model: DataFrame, category: str, k: int, tie) -> DataFrame:
    """Words with the largest max/min ratio of P(word | category) across categories.

    Probabilities are recomputed from the document counts, so equal
    probabilities compare equal and ``tie`` is favoured on equality.
    """
    sizes = model.where(F.col("word").isNull()).select(category, F.col("docs").alias("d_c"))
    probs = (model.where(F.col("word").isNotNull())
             .join(F.broadcast(sizes), category)
             .select("word", category, ((F.col("docs") + 0.5) / (F.col("d_c") + 1)).alias("p")))
    per_word = probs.groupBy("word").agg(
        (F.max("p") / F.min("p")).alias("ratio"),
        F.max_by(category, F.struct(F.col("p"), (F.col(category) == F.lit(tie))))
        .alias("favours"))
    return top_k(per_word, [F.desc("ratio"), F.asc("word")], k)
