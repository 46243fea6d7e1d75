"""Prepare a document table for training: filter, de-duplicate, decontaminate, pack.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes every
stage's result to the session's shared folder and hands it to the next one. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendloom.llm import decontamination, line_dedup, near_dedup, packing, toxicity
from trendloom.llm.queries import learned_toxicity
from trendloom.session import run_dir
from trendloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity grammar rejects go."""
    return toxicity.drop_toxic(docs, learned_toxicity(spark, data_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Runs of lines that an earlier document already holds go, and texts left empty by that."""
    return line_dedup.drop_repeated_runs(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return near_dedup.drop_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of benchmark items are cut out of the texts."""
    return decontamination.remove_passages(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenised documents, placed in training sequences."""
    return packing.pack(packing.token_pieces(docs, packing.default_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs, folder = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
