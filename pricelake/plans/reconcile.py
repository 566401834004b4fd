"""Comparison of the stored price table with a copy of it, and repair of the copy.

Digests of both sides are compared first by month, then by range of keys in the months that
differ; only rows of ranges that differ are compared themselves. A digest is a row count and
sums of row hashes, so it doesn't depend on the order of rows and adds up from ranges to months.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.plans.exchange import parse_price_lines
from pricelake.schemas import PRICE_HISTORY, PRICE_KEY
from pricelake.session import work_dir
from pricelake.sources.price_store import MONTH, MonthPartitionedTable
from pricelake.sources.tables import Tables

RANGE = "_range"
DIGEST = ["_rows", "_low", "_high"]


def digests(rows: DataFrame, by: list[str]) -> DataFrame:
    """Row count and sums of both halves of the row hashes, for each group of ``by``."""
    hashed = rows.withColumn("_hash", F.xxhash64(*PRICE_HISTORY.columns))
    return hashed.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("_hash").bitwiseAND(0xFFFFFFFF)).alias("_low"),
        F.sum(F.shiftrightunsigned("_hash", 32)).alias("_high"),
    )


def differing(stored: DataFrame, copy: DataFrame, by: list[str]) -> DataFrame:
    """The groups of ``by`` whose digests differ, or that only one side has."""
    ours = digests(stored, by)
    theirs = digests(copy, by).select(*by, *[F.col(c).alias(f"{c}_copy") for c in DIGEST])
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"{c}_copy")) for c in DIGEST))
    return ours.join(theirs, by, "full_outer").filter(~same).select(*by)


def differing_months(stored: DataFrame, copy: DataFrame) -> list[str]:
    """At most one value per calendar month."""
    return sorted(r[0] for r in differing(stored, copy, [MONTH]).collect())


def row_differences(stored: DataFrame, copy: DataFrame) -> DataFrame:
    """One row per key that ``copy`` doesn't hold exactly once with the stored price.

    Rows are counted by key and price first, so a key repeated without end is no burden.
    """
    both = stored.select(*PRICE_HISTORY.columns, F.lit(1).alias("_s")).unionByName(
        copy.select(*PRICE_HISTORY.columns, F.lit(0).alias("_s"))
    )
    prices = both.groupBy(*PRICE_HISTORY.columns).agg(
        F.max("_s").alias("_stored"), F.sum(1 - F.col("_s")).alias("_copies")
    )
    is_stored = F.col("_stored") == 1
    keys = prices.groupBy(*PRICE_KEY).agg(
        F.max("_stored").alias("_stored"),
        F.max(F.when(is_stored, F.col("price"))).alias("stored_price"),
        F.sum("_copies").alias("copy_rows"),
        F.sum(F.when(is_stored, F.col("_copies")).otherwise(0)).alias("equal_rows"),
    )
    copies, equal = F.col("copy_rows"), F.col("equal_rows")
    difference = (
        F.when(copies == 0, "missing")
        .when(F.col("_stored") == 0, "extra")
        .when(equal < copies, "changed")
        .when(copies > 1, "repeated")
    )
    return (
        keys.withColumn("difference", difference)
        .filter(F.col("difference").isNotNull())
        .select(*PRICE_KEY, "difference", "stored_price", "copy_rows", "equal_rows")
    )


def compare(stored: DataFrame, copy: DataFrame, ranges: int = 256) -> DataFrame:
    """Differences between two price tables with a month column; see ``row_differences``.

    ``ranges`` is the number of key ranges in a month; there is one small row for each
    range that differs, so that these are bounded by the calendar.
    """
    months = differing_months(stored, copy)
    in_range = F.pmod(F.xxhash64("tcgplayer_id", "foiling"), F.lit(ranges))
    ours, theirs = (t.filter(F.col(MONTH).isin(months)).withColumn(RANGE, in_range) for t in (stored, copy))
    parts = F.broadcast(differing(ours, theirs, [MONTH, RANGE]).checkpoint())
    return row_differences(*(t.join(parts, [MONTH, RANGE], "left_semi") for t in (ours, theirs)))


def repair(stored: DataFrame, copy: MonthPartitionedTable) -> list[str]:
    """Make ``copy`` equal to ``stored`` by replacing the months that differ; returns them."""
    months = differing_months(stored, copy.read_with_month())
    copy.replace_months(stored.filter(F.col(MONTH).isin(months)), months)
    return months


def reconcile_price_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the warehouse copy, filled by appending exported lines, disagrees with the
    stored prices; the copy is repaired afterwards."""
    t = Tables(spark, base_dir)
    copy = MonthPartitionedTable(spark, work_dir(spark, "reconcile") + "/warehouse_prices")
    copy.create(parse_price_lines(t.price_export_lines).filter("accepted"))
    stored = copy.with_part(t.price_history)
    found = compare(stored, copy.read_with_month()).checkpoint()
    repair(stored, copy)
    return found
