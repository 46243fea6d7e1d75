"""Named corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.llm import toxicity as tox
from trendloom.llm.decontamination import find_passages
from trendloom.llm.line_dedup import line_report
from trendloom.llm.mixing import mix_sources, n_words
from trendloom.llm.near_dedup import near_copies
from trendloom.llm.packing import default_tokenizer, pack, token_pieces
from trendloom.llm.quality_model import judge_language
from trendloom.llm.quality_rules import judge_quality
from trendloom.llm.secrets import learn_field, scan_secrets
from trendloom.llm.substring_dedup import remove_repeats
from trendloom.llm.token_alignment import align_tokens, score_alignment
from trendloom.llm.url_filter import filter_urls
from trendloom.sources.tables import read_table


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of ids that no classifier may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learned_toxicity(spark: SparkSession, data_dir: str) -> tox.Grammar:
    """The toxicity grammar learned from the labelled documents that are not held out."""
    labels = tox.sample_labels(read_table(spark, data_dir, "labels").where(~held_out()).select("doc_id", "toxic"))
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tox.learn_grammar(texts.join(F.broadcast(labels), "doc_id"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it reaches 0.3."""
    docs = read_table(spark, data_dir, "documents")
    scored = tox.score_toxicity(docs, learned_toxicity(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


#: Sites and site sections that the crawl leaves out or takes in.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the URL rules for every crawled page."""
    return filter_urls(spark, read_table(spark, data_dir, "pages"), URL_RULES)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the weighed quality rules keep, after two fixed limits.

    Texts under ten words, and those with over a fifth of their words in repeated
    five-word windows, fail whatever the rules say.
    """
    judged = judge_quality(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "good")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold ten-word windows of benchmark items, and of which items."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "spans")


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096."""
    return pack(token_pieces(read_table(spark, data_dir, "documents"), default_tokenizer())).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one already holds."""
    return line_report(read_table(spark, data_dir, "documents"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of every document, and the one of each group that stays."""
    return near_copies(read_table(spark, data_dir, "documents"), threshold=0.85).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def language_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like the trusted ones in their language."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return judge_language(read_table(spark, data_dir, "documents"), trusted)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without the 35-word runs that occur elsewhere."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, and all spans."""
    docs = read_table(spark, data_dir, "documents")

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return scan_secrets(docs, learn_field(docs)).select(
        "doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"), number("hex").alias("n_hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "field")), 256).alias("base_sha256"), joined("spans").alias("spans"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document, and how usual the links are."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return score_alignment(aligned.select("doc_id", "n_a", "n_b", F.size("pairs").cast("long").alias("n_groups"), digest, "pairs")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes that makes 150% of the corpus by source weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", n_words("text").alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
