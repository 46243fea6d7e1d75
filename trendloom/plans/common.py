"""Shared plumbing for the named jobs: table loading and report export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendloom.session import run_dir, use_utc
from trendloom.sources.tables import read_table

# Tracked search terms of the trend stream and the lead candidate's words.
SEARCH_TERMS = ("rowan", "vale")
LEAD_TERMS = ("rowan", "vale")
LEAD_PHRASE = "Rowan Vale"
TARGET = "vale"
YEARS = (2007, 2015)


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Pin UTC and read the named tables of a data folder."""
    use_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


def export_csv(df: DataFrame, path: str, schema: StructType, order=None,
               mode: str = "errorifexists") -> DataFrame:
    """Write a report as CSV with a header and hand back the written file.

    Text is quoted and escaped so commas, quotes and line breaks survive,
    and white space is kept as it is. An existing folder at ``path`` is an
    error unless the caller passes another ``mode``.
    """
    if order is not None:
        df = df.orderBy(*order)
    opts = dict(header=True, quoteAll=True, escape='"', multiLine=True,
                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    df.write.mode(mode).options(**opts).csv(path)
    return df.sparkSession.read.schema(schema).options(**opts).csv(path)


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job; also pins the session to UTC."""
    use_utc(spark)
    return run_dir(spark, job)
