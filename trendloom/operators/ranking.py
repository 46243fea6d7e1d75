"""Ranking: full sorts, global top-k and top-k per group with stable ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order: Sequence) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence, k: int | None,
                    rank_col: str = "rank") -> DataFrame:
    """Number rows within each group by ``order`` and keep the first k.

    With a ``row_number() <= k`` filter Spark plans a WindowGroupLimit, so
    each task keeps only its local top k per group before the shuffle and a
    huge group never reaches one task whole.
    """
    w = Window.partitionBy(*by).orderBy(*_order(order))
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked


def top_k(df: DataFrame, order: Sequence, k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order``, numbered 1..k.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: every task keeps its
    own k best rows and only those meet in one place.
    """
    best = df.orderBy(*_order(order)).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*_order(order))))


def slice_rows(df: DataFrame, order: Sequence, offset: int, n: int) -> DataFrame:
    """Rows offset+1 .. offset+n of ``order``."""
    return df.orderBy(*_order(order)).offset(offset).limit(n)
