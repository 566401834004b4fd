"""Exact, gap-free row numbering in a global order without a single-partition window.

Rows are dealt into sorted ranges of the whole order, so equal leading values can fill
several ranges and each range stays as small as any shuffle partition. A row's number is
its place in its range plus the row count of the ranges before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACE_BITS = 33  # of ``monotonically_increasing_id``: the place in the partition


def global_index(df: DataFrame, order: Sequence[Column], index_col: str = "index") -> DataFrame:
    """Add ``index_col``: the 0-based position of each row in ``order``, a total order of the rows.

    Range boundaries come from a first look at the rows, so they are checkpointed before;
    the sorted ranges are too, which keeps the numbers if an executor is lost.
    """
    ranged = df.checkpoint().repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    place = F.monotonically_increasing_id()
    placed = ranged.withColumn("_place", place).select(
        *df.columns,
        F.shiftright("_place", PLACE_BITS).alias("_range"),
        F.col("_place").bitwiseAND((1 << PLACE_BITS) - 1).alias("_place"),
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("_range")
        .agg(F.count(F.lit(1)).alias("_size"))
        .select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    )
    # One row per partition, so the window and the broadcast stay small.
    return (
        placed.join(F.broadcast(offsets), "_range")
        .withColumn(index_col, F.col("_place") + F.col("_offset"))
        .drop("_range", "_place", "_offset")
    )


def fixed_size_batches(indexed: DataFrame, n: int, index_col: str = "index") -> DataFrame:
    """Assign ``batch_no = index div n``; the last batch may be short."""
    if n < 1:
        raise ValueError("batch size must be at least 1")
    return indexed.withColumn("batch_no", F.floor(F.col(index_col) / F.lit(n)).cast("bigint"))
