"""Merge semantics: insert-if-absent (first write wins) and upsert (last write wins)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def new_keys_only(target: DataFrame, candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Candidates whose key is not stored yet (stored rows are never changed)."""
    return candidates.join(target.select(*keys), list(keys), "left_anti")


def without_keys(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key is not among ``others``; a null key part equals a null.

    Price tables are small files but many rows, so Spark must not broadcast them by file size.
    """
    found = others.select(*[F.col(k).alias(f"_key_{k}") for k in keys])
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys))
    return rows.join(found.hint("merge"), same, "left_anti")


def insert_if_absent(target: DataFrame, candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target after appending candidates with new keys; one candidate per key expected."""
    added = new_keys_only(target, candidates, keys).select(*target.columns)
    return target.unionByName(added)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target after an upsert: updated keys take the update row (NULLs included),
    other stored rows stay, new keys are added. ``updates`` holds one row per key."""
    kept = without_keys(target, updates, keys)
    return kept.unionByName(updates.select(*target.columns))


def upsert_touched_months(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], date_col: str = "snapshot_date"
) -> DataFrame:
    """``upsert`` where only the target's rows in months the updates touch take part
    in the join; rows of other months pass through without a shuffle.

    The date column must be part of the key, so a key never moves between months.
    The touched months are one row per calendar month, so broadcasting them is
    bounded by the calendar, not by the data.
    """
    month = F.trunc(F.col(date_col), "month")
    months = F.broadcast(updates.select(month.alias("_month")).distinct())
    tagged = target.withColumn("_month", month)
    touched = tagged.join(months, "_month", "left_semi").drop("_month")
    untouched = tagged.join(months, "_month", "left_anti").drop("_month")
    return untouched.unionByName(upsert(touched, updates, keys))
