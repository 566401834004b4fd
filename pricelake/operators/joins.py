"""Join operators with SQL NULL semantics that Spark's equi-joins do not give directly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_unknown_parts(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """``pairs`` and all that they match under SQL ``IN`` if a part is unknown, once each.

    (1, R) matches (1, R), (1, NULL), (NULL, R) and (NULL, NULL). Columns ``a`` and ``b``
    must be non-null; other columns are kept.
    """
    others = [c for c in pairs.columns if c not in (a, b)]
    known = {c: [F.col(c), F.lit(None).cast(pairs.schema[c].dataType)] for c in (a, b)}
    patterns = F.array(*(F.struct(x.alias(a), y.alias(b)) for x in known[a] for y in known[b]))
    return pairs.distinct().select(*others, F.explode(patterns).alias("_pair")).select(*others, "_pair.*").distinct()


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col("_a")) & F.col(b).eqNullSafe(F.col("_b"))


def without_pairs(left: DataFrame, right: DataFrame, a: str, b: str) -> DataFrame:
    """Rows of ``left`` whose (a, b) is not in ``right``; NULL parts compare as equal."""
    return left.join(right.select(F.col(a).alias("_a"), F.col(b).alias("_b")), _same(a, b), "left_anti")


def not_in_pairs(left: DataFrame, right: DataFrame, a: str, b: str) -> DataFrame:
    """Rows of ``left`` whose (a, b) survive SQL ``(a, b) NOT IN (SELECT a, b FROM right)``.

    ``right``'s columns must be non-null. Under three-valued logic a left row with a
    NULL part is dropped as soon as the other part matches any right row. The few distinct
    pairs of ``right`` are therefore joined in every NULL pattern, in one equi-join instead
    of a nested loop over both tables.
    """
    return without_pairs(left, with_unknown_parts(right.select(a, b), a, b), a, b)


def pairs_dropped_by_not_in(left: DataFrame, right: DataFrame, a: str, b: str) -> DataFrame:
    """Rows of ``left`` that SQL ``(a, b) NOT IN (right)`` removes (the complement)."""
    dropping = with_unknown_parts(right.select(a, b), a, b).select(F.col(a).alias("_a"), F.col(b).alias("_b"))
    return left.join(dropping, _same(a, b), "left_semi")
