"""Per-key selection by an explicit order, as partially aggregated hash aggregates.

``min``/``max`` of a struct combine map-side, so a key that holds a third of
all rows is reduced inside each task before the shuffle, unlike a window that has
to sort every row of the key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], fn) -> DataFrame:
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    # The order leads the row itself, so its columns are shuffled once.
    row = fn(F.struct(*order, *[c for c in others if c not in order]))
    return df.groupBy(*keys).agg(row.alias("_picked")).select(
        *keys, *[F.col(f"_picked.{c}").alias(c) for c in others]
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the least ``order`` per key (order columns must be non-null and unique per key)."""
    return _pick(df, keys, order, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key; NULL values are kept, not skipped."""
    return _pick(df, keys, order, F.max)
