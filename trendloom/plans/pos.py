"""Part-of-speech jobs: post annotation, nouns and gerunds per candidate, the batch report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from trendloom.functions import text as T
from trendloom.functions.pos import tagged_tokens, with_pos_tags
from trendloom.operators.keywords import drop_stopwords, stopwords
from trendloom.operators.ranking import top_k_per_group
from trendloom.plans.common import export_csv, job_dir, tables
from trendloom.plans.keywords import CANDIDATE_KEYWORDS_SCHEMA, top_candidate_keywords, word_order
from trendloom.plans.posts import VOLUME_SCHEMA, politics_mentions, yearly_volume


def annotate(posts: DataFrame, text: str = "body") -> DataFrame:
    """Add n_words (tokens, punctuation included) and pos (token, tag) pairs."""
    return (with_pos_tags(posts, text)
            .withColumn("n_words", F.coalesce(F.size("pos"), F.lit(0)).cast("int")))


def post_pos_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post with its tokens and part-of-speech tags."""
    (posts,) = tables(spark, data_dir, "posts")
    return annotate(posts.select("post_id", "body")).select("post_id", "n_words", "pos")


def tagged_word_counts(posts: DataFrame, candidates: DataFrame, stop,
                       tags: Sequence[str]) -> DataFrame:
    """(candidate, word, n): tokens with one of ``tags`` in politics posts naming each candidate.

    Tokens keep their case; they must be ASCII letters and digits and not a
    stop word as written, so a capitalised stop word is kept.
    """
    tagged = politics_mentions(posts, candidates).select("candidate", "body")
    pairs = tagged_tokens(tagged, "body", keep=["candidate"])
    words = (pairs.where(F.col("tag").isin(list(tags)))
             .select("candidate", F.col("token").alias("word"))
             .where(T.is_ascii_alnum("word")))
    words = drop_stopwords(words, stop)
    return words.groupBy("candidate", "word").agg(F.count(F.lit(1)).alias("n"))


def top_tagged(posts, candidates, lines, tags, k=15) -> DataFrame:
    stop = stopwords(lines)
    counts = tagged_word_counts(posts, candidates, stop, tags)
    return (top_k_per_group(counts, ["candidate"], word_order(), k)
            .select("candidate", F.col("rank").cast("int"), "word", "n"))


def candidate_top_nouns(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Top singular common nouns (NN) per candidate, case kept."""
    posts, candidates, lines = tables(spark, data_dir, "posts", "candidates", "stopword_lines")
    return top_tagged(posts, candidates, lines, ("NN",), k)


def candidate_top_modifiers(spark: SparkSession, data_dir: str, k: int = 15,
                            tags: Sequence[str] = ("VBG",)) -> DataFrame:
    """Top gerunds (VBG) per candidate; pass tags=('JJ',) for adjectives."""
    posts, candidates, lines = tables(spark, data_dir, "posts", "candidates", "stopword_lines")
    return top_tagged(posts, candidates, lines, tuple(tags), k)


REPORT_SCHEMA = StructType([StructField("report", StringType()), StructField("rows", LongType())])


def candidate_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch report per candidate, as CSV files.

    Yearly politics volume, top 15 keywords, top 15 nouns and top 15
    gerunds; the politics rows naming a candidate are computed once and
    kept for the four reports. Returns one row per CSV with its row count.
    """
    posts, candidates, lines = tables(spark, data_dir, "posts", "candidates", "stopword_lines")
    out = job_dir(spark, "candidate_batch_report")
    politics = posts.where(F.col("subreddit") == "politics").persist()
    try:
        reports = {
            "yearly_volume": (yearly_volume(politics, candidates), VOLUME_SCHEMA,
                              ["year", "candidate"]),
            "top_keywords": (top_candidate_keywords(politics, candidates, lines, 15),
                             CANDIDATE_KEYWORDS_SCHEMA, ["candidate", "rank"]),
            "top_nouns": (top_tagged(politics, candidates, lines, ("NN",)),
                          CANDIDATE_KEYWORDS_SCHEMA, ["candidate", "rank"]),
            "top_gerunds": (top_tagged(politics, candidates, lines, ("VBG",)),
                            CANDIDATE_KEYWORDS_SCHEMA, ["candidate", "rank"]),
        }
        counts = []
        for name, (df, schema, order) in reports.items():
            written = export_csv(df, f"{out}/{name}.csv", schema, order=order)
            counts.append((name, written.count()))
    finally:
        politics.unpersist()
    return spark.createDataFrame(counts, REPORT_SCHEMA)
