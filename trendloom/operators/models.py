"""Hooks that run a user's own model on executors, batch by batch.

The built-in scorer and tagger are JVM expressions. When a team brings its
own model (a trained sentiment scorer, a statistical tagger), these hooks
run it with ``mapInPandas``: Arrow moves rows in batches, the model is built
once per task by ``factory`` rather than once per row, and a failure either
gives null or stops the job, as configured.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType, DoubleType, StringType, StructField, StructType,
)


def batch_scorer(df: DataFrame, text_col: str, factory: Callable[[], Callable[[list], list]],
                 out_col: str = "score", batch_size: int = 8000,
                 on_error: str = "null") -> DataFrame:
    """Add ``out_col``: scores from ``factory()``, called on lists of up to batch_size texts.

    The scorer returned by ``factory`` takes a list of texts and returns a
    list of floats (or None) of the same length.
    """
    if on_error not in ("null", "raise"):
        raise ValueError("on_error is 'null' or 'raise'")
    schema = StructType(df.schema.fields + [StructField(out_col, DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = factory()
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                part = batch.iloc[start:start + batch_size].copy()
                try:
                    scores = list(scorer(part[text_col].tolist()))
                except Exception:
                    if on_error == "raise":
                        raise
                    scores = [None] * len(part)
                part[out_col] = pd.array(scores, dtype="Float64")
                yield part

    return df.mapInPandas(run, schema)


TAGGED = ArrayType(StructType([StructField("token", StringType()),
                               StructField("tag", StringType())]))


def batch_tagger(df: DataFrame, text_col: str,
                 factory: Callable[[], Callable[[str], list[tuple[str, str]]]],
                 out_col: str = "pos") -> DataFrame:
    """Add ``out_col``: (token, tag) pairs from a user's tokenizer and tagger.

    ``factory()`` returns a function of one text giving its tagged tokens;
    it is built once per task.
    """
    schema = StructType(df.schema.fields + [StructField(out_col, TAGGED)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tagger = factory()
        for batch in batches:
            batch = batch.copy()
            batch[out_col] = [None if t is None else [{"token": w, "tag": g} for w, g in tagger(t)]
                              for t in batch[text_col]]
            yield batch

    return df.mapInPandas(run, schema)
