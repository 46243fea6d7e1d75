"""Order-dependent operators that stay spread over many tasks.

``carry_forward`` gives each row the last non-null value seen before it in
its sequence, and ``rank_within_groups`` numbers every row of its group in
sort order. Neither puts a whole group into one task: work is done per block
or per sorted partition, and only one small summary row per block or
partition is combined with a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.session import checkpointed


def carry_forward(df: DataFrame, value: str, by: Sequence[str], order: str,
                  out: str | None = None, block: int = 100_000) -> DataFrame:
    """Fill ``out`` with the latest non-null ``value`` at or before each row.

    Rows are cut into blocks of ``block`` consecutive ``order`` values per
    sequence. Inside a block a bounded window carries values; across blocks
    the last value of every earlier block is carried on a table of one row
    per block and joined back.
    """
    out = out or value
    blk = F.floor(F.col(order) / block).cast("bigint")
    with_blk = df.withColumn("_blk", blk)
    inner = Window.partitionBy(*by, "_blk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = with_blk.withColumn("_local", F.last(value, ignorenulls=True).over(inner))
    last_in_block = (with_blk.where(F.col(value).isNotNull())
                     .groupBy(*by, "_blk").agg(F.max_by(value, order).alias("_blk_last")))
    # Every block, with or without a value of its own, takes the last value of
    # the nearest earlier block that has one.
    before = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = with_blk.select(*by, "_blk").distinct()
    latest = (blocks.join(last_in_block, [*by, "_blk"], "left")
              .withColumn("_carry", F.last("_blk_last", ignorenulls=True).over(before))
              .select(*by, "_blk", "_carry"))
    joined = local.join(latest, [*by, "_blk"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_local"), F.col("_carry"))).drop(
        "_blk", "_local", "_carry")


def rank_within_groups(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                       rank_col: str = "rank", rank_type: str = "int") -> DataFrame:
    """Number the rows of each group 1, 2, ... in ``order``, without a per-group task.

    A group of over two billion rows needs ``rank_type="long"``.

    The rows are sorted globally (range partitioning spreads a big group
    over many partitions); each row's position inside its partition comes
    from ``monotonically_increasing_id``, and a table of one row per group
    and partition gives the rows of the same group in earlier partitions.
    The sorted rows are checkpointed first, so the ids stay fixed when the
    plan is evaluated more than once or a task is retried.
    """
    cols = [F.col(c) for c in by]
    ranked_src = df.orderBy(*cols, *order).withColumn("_pid", F.spark_partition_id())
    ranked_src = ranked_src.withColumn(
        "_idx", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    stable = checkpointed(ranked_src)
    per_part = stable.groupBy(*by, "_pid").agg(F.min("_idx").alias("_first"),
                                                F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_before", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    joined = stable.join(offsets.select(*by, "_pid", "_first", "_before"), [*by, "_pid"])
    rank = F.col("_idx") - F.col("_first") + F.col("_before") + 1
    return joined.withColumn(rank_col, rank.cast(rank_type)).drop("_pid", "_idx", "_first", "_before")
