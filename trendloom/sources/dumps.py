"""Monthly comment dumps: JSON-lines files named ``RC_YYYY-MM.json``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trendloom.schemas import POST_JSON

CORRUPT_COL = "_corrupt_record"
MONTH_OF_FILE = r"RC_(\d{4}-\d{2})\.json"


def read_dumps(spark: SparkSession, paths: str | Sequence[str], mode: str = "FAILFAST"
               ) -> tuple[DataFrame, DataFrame | None]:
    """Read dump files with an explicit schema.

    Lines are read as text and parsed with ``from_json``, so each line is
    one record and blank lines are skipped. ``mode='FAILFAST'`` stops the
    job at the first malformed line. ``mode='QUARANTINE'`` keeps reading and
    returns malformed lines, with their file, as a second DataFrame. Each
    row carries ``source_file``, the name of the file it came from.
    """
    if isinstance(paths, str):
        paths = [paths]
    if mode not in ("FAILFAST", "QUARANTINE"):
        raise ValueError(f"unknown mode {mode!r}")
    lines = (spark.read.text(list(paths))
             .select("value", F.col("_metadata.file_name").alias("source_file"))
             .where(F.trim("value") != ""))
    if mode == "FAILFAST":
        rec = F.from_json("value", POST_JSON, {"mode": "FAILFAST"})
        return lines.select(rec.alias("r"), "source_file").select("r.*", "source_file"), None
    schema = StructType(POST_JSON.fields + [StructField(CORRUPT_COL, StringType())])
    rec = F.from_json("value", schema, {"mode": "PERMISSIVE",
                                        "columnNameOfCorruptRecord": CORRUPT_COL})
    parsed = lines.select(rec.alias("r"), "source_file")
    good = (parsed.where(F.col(f"r.{CORRUPT_COL}").isNull())
            .select(*[F.col(f"r.{f.name}") for f in POST_JSON.fields], "source_file"))
    bad = (parsed.where(F.col(f"r.{CORRUPT_COL}").isNotNull())
           .select("source_file", F.col(f"r.{CORRUPT_COL}").alias("line")))
    return good, bad


def month_files(months: Sequence[str]) -> list[str]:
    """File names of the dumps of the given 'YYYY-MM' months."""
    return [f"RC_{m}.json" for m in months]


def dump_paths(root: str, months: Sequence[str]) -> list[str]:
    """Paths of the chosen months' dumps below ``root`` (any Hadoop URI)."""
    return [f"{root.rstrip('/')}/{name}" for name in month_files(months)]


def file_month(source_file) -> F.Column:
    """'YYYY-MM' taken from a dump file name, null when the name does not fit."""
    col = F.col(source_file) if isinstance(source_file, str) else source_file
    m = F.regexp_extract(col, MONTH_OF_FILE, 1)
    return F.when(m != "", m)
