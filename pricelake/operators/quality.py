"""Data-quality checks that return their violations (an empty result is a pass),
and column defaults for rows that omit a column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.text import text_length
from pricelake.schemas import TableSpec


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Values held by more than one row (NULLs ignored): (value, count)."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > 1)
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any of ``columns``."""
    return df.filter(_any([F.col(c).isNull() for c in columns]))


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by several rows or with a NULL part: keys and ``rows``."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter((F.col("rows") > 1) | _any([F.col(k).isNull() for k in keys]))
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Child rows whose non-null ``key`` names no parent row."""
    parents = parent.select(F.col(parent_key).alias("_parent")).distinct()
    return child.filter(F.col(key).isNotNull()).join(
        parents, F.col(key) == F.col("_parent"), "left_anti"
    )


def check_limits(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (row, column) whose text is longer than its declared limit
    (trailing spaces not counted): the row's key, column_name, length, limit."""
    items = [
        F.when(
            text_length(F.col(c)) > F.lit(n),
            F.struct(
                F.lit(c).alias("column_name"),
                text_length(F.col(c)).cast("int").alias("length"),
                F.lit(n).alias("limit"),
            ),
        )
        for c, n in spec.limits.items()
        if c in df.columns
    ]
    return df.select(*spec.key, F.inline(F.array_compact(F.array(*items))))


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add omitted columns that have a default. A column that is present keeps its
    NULLs (a default applies to an omitted column, not to an explicit NULL)."""
    out = df
    for column, value in spec.defaults.items():
        if column not in out.columns:
            field = spec.schema[column]
            out = out.withColumn(column, F.lit(value).cast(field.dataType))
    return out
