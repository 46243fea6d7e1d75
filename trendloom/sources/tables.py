"""Readers for the Parquet tables a data folder holds, one file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendloom.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, so the scan prunes columns.

    Unknown names are read with the file's own schema.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
