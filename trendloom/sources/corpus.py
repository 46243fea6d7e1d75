"""Labelled CSV exports and one-document-per-file corpora."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.schemas import LABELED_POSTS

CSV_OPTIONS = dict(header=True, multiLine=True, escape='"', quote='"')


def read_labeled_csv(spark: SparkSession, path: str) -> DataFrame:
    """(label double, text) from CSV whose quoted text may hold quotes and line breaks."""
    return spark.read.schema(LABELED_POSTS).options(**CSV_OPTIONS).csv(path)


def write_labeled_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write (label, text) as CSV that ``read_labeled_csv`` reads back unchanged."""
    (df.write.mode(mode).options(**CSV_OPTIONS, quoteAll=True,
                                         ignoreLeadingWhiteSpace=False,
                                         ignoreTrailingWhiteSpace=False).csv(path))


def read_corpus(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """(file_id, category, text): one row per file below ``root``.

    file_id is the path relative to ``root`` and category the name of the
    file's parent folder, as in a corpus laid out as ``<category>/<file>``.
    Each file is read whole, so one document is one row.
    """
    base = root.rstrip("/")
    df = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
          .text(base, wholetext=True))
    path = F.col("_metadata.file_path")
    folder = quote(re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", base))
    rel = F.regexp_extract(path, rf"\Q{folder}\E/(.+)\z", 1)
    return df.select(rel.alias("file_id"),
                     F.regexp_extract(path, r"([^/]+)/[^/]+\z", 1).alias("category"),
                     F.col("value").alias("text"))
