"""Streaming sources and small helpers shared by the stream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendloom.schemas import TWEETS
from trendloom.sources.tables import table_path


def read_tweet_stream(spark: SparkSession, folder: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None, fmt: str = "parquet",
                      schema: StructType = TWEETS) -> DataFrame:
    """An unbounded DataFrame of tweets landing as files in ``folder``.

    The schema is explicit, so the stream never infers it from the first
    files. ``glob`` keeps only file names that match it; ``fmt`` may be
    'parquet' or 'json'.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(folder)


def read_tweet_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tweets table of a data folder as a stream, be it one file or a folder of files."""
    # Spark streams a single file only through a pattern; the braces make the name one.
    folder, name = table_path(data_dir, "tweets").rsplit("/", 1)
    return read_tweet_stream(spark, f"{folder}/{{{name}}}")


def ensure_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> None:
    """Create an empty table at ``path`` so readers work before the first batch."""
    spark.createDataFrame([], schema).write.mode("append").format(fmt).save(path)


def run(query, timeout_s: float | None = None):
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
