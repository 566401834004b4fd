"""Keys and references of delivered files, learned from their rows alone."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.text import null_tokens
from pricelake.sources.tables import Tables

FOUND_SCHEMA = "kind string, table_name string, columns array<string>, target_table string, target_column string"
POSITION_COLUMNS = ("file_name", "line_no")
MAX_COLUMNS = 62  # a set of columns is kept in the bits of one long
GROUPS = 64  # groups of equal rows that are looked at for each set of columns


def refine(candidates: set[int], agreed: int, width: int) -> set[int]:
    """The smallest column sets that also tell two rows apart that agree in ``agreed``."""
    failed = {k for k in candidates if k & ~agreed == 0}
    kept = candidates - failed
    wider = {k | 1 << i for k in failed for i in range(width) if not agreed >> i & 1}
    return kept | {w for w in wider if not any(k & ~w == 0 for k in kept)}


def agreements(rows: DataFrame, columns: list[str], sets: Iterable[int]) -> set[int]:
    """For each of ``sets`` that is no key, in which columns some rows agree that it can't tell apart.

    All rows are first grouped by a digest of each set, so that whole rows are only compared in
    some of the groups that hold several. If digests are equal and no such rows agree, the
    values themselves decide. What comes back are column sets, so their number depends on the
    columns and not on the rows.
    """
    names = {s: [c for i, c in enumerate(columns) if s >> i & 1] for s in sets}
    digests = [
        F.struct(F.lit(s).cast("bigint").alias("_set"), F.xxhash64(*(F.col(c).isNull() for c in group), *group).alias("_digest"))
        for s, group in names.items()
        if group
    ]
    if not digests:
        return _agreements(rows, columns, list(names.values()))
    place = ["_set", "_digest"]
    several = rows.select(F.inline(F.array(*digests))).groupBy(*place).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    looked_at = several.groupBy("_set", F.pmod("_digest", F.lit(GROUPS))).agg(F.min("_digest").alias("_digest")).select(*place).checkpoint()
    chosen = rows.select("*", F.inline(F.array(*digests))).join(F.broadcast(looked_at), place)
    found = _agreements(chosen, columns, [place])
    doubtful = [r[0] for r in looked_at.select("_set").distinct().collect() if not any(r[0] & ~a == 0 for a in found)]
    if doubtful:
        found |= _agreements(rows, columns, [names[s] for s in doubtful])
    return found


def _agreements(rows: DataFrame, columns: list[str], groupings: list[list[str]]) -> set[int]:
    """In which columns rows agree that are equal in one of ``groupings``; a group shows its two
    extremes in two orders."""
    used = sorted({c for group in groupings for c in group})
    orders = {"_up": columns, "_down": columns[::-1]}
    whole = rows.select("*", *[F.struct(*order).alias(name) for name, order in orders.items()])
    ends = [f(name).alias(f"{name}_{f.__name__}") for name in orders for f in (F.min, F.max)]
    groups = whole.groupingSets(groupings, *used).agg(F.count(F.lit(1)).alias("_n"), *ends).filter("_n > 1")

    def agreed(order: str) -> Column:
        bits = (
            F.when(F.col(f"{order}_min")[c].eqNullSafe(F.col(f"{order}_max")[c]), F.lit(1 << i)).otherwise(F.lit(0))
            for i, c in enumerate(columns)
        )
        return reduce(Column.__add__, (b.cast("bigint") for b in bits))

    found = groups.select(F.explode(F.array(*map(agreed, orders))).alias("agreed")).distinct()
    return {r.agreed for r in found.collect()}


def minimal_keys(rows: DataFrame, sets_per_job: int = 24) -> list[list[str]]:
    """All smallest sets of columns in which no two rows agree; null agrees with null.

    Every candidate is checked against all rows. Rows that a candidate can't tell apart rule
    out all other sets that can't either, so few sets are ever checked. A table with equal
    rows has no key; one with fewer than two rows has the empty one.
    """
    columns = sorted(rows.columns)
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"{len(columns)} columns; at most {MAX_COLUMNS} can be searched")
    if len(rows.take(2)) < 2:
        return [[]]
    candidates, proven = refine({0}, 0, len(columns)), set()
    while unproven := sorted(candidates - proven, key=lambda s: (s.bit_count(), s))[:sets_per_job]:
        for agreed in sorted(agreements(rows, columns, unproven), key=int.bit_count, reverse=True):
            candidates = refine(candidates, agreed, len(columns))
        proven |= candidates & set(unproven)
    return sorted([c for i, c in enumerate(columns) if k >> i & 1] for k in candidates)


def references(tables: dict[str, DataFrame]) -> list[tuple[str, str, str, str]]:
    """All (table, column, other table, other column) where every value of the first column
    occurs in the second. Missing-value tokens are no values."""
    columns = [(name, c) for name, df in tables.items() for c in df.columns if c not in POSITION_COLUMNS]
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"{len(columns)} columns; at most {MAX_COLUMNS} can be searched")
    bit = {column: 1 << i for i, column in enumerate(columns)}

    def values(name: str) -> DataFrame:
        own = [c for t, c in columns if t == name]
        pairs = [
            F.struct(null_tokens(F.col(c).cast("string")).alias("value"), F.lit(bit[name, c]).cast("bigint").alias("found"))
            for c in own
        ]
        return tables[name].select(F.inline(F.array(*pairs))).filter("value IS NOT NULL")

    places = reduce(DataFrame.unionByName, map(values, tables)).groupBy("value").agg(F.bit_or("found").alias("found"))
    # Where all values of a column are found together: one number for each column.
    common = places.agg(
        *[F.bit_and(F.when(F.col("found").bitwiseAND(F.lit(b)) != 0, F.col("found"))).alias(f"_{b}") for b in bit.values()]
    ).first()
    return [
        (*column, *other)
        for column, b in bit.items()
        for other, b2 in bit.items()
        if column != other and (common[f"_{b}"] or 0) & b2
    ]


def discover(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per key of each table and per reference between any two columns."""
    keys = [("key", name, key, None, None) for name, df in tables.items() for key in minimal_keys(df)]
    links = [("reference", t, [c], t2, c2) for t, c, t2, c2 in references(tables)]
    return spark.createDataFrame(keys + links, FOUND_SCHEMA)


def discover_file_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """What identifies a row of the delivered catalog files, and which columns refer to others."""
    t = Tables(spark, base_dir)
    return discover(spark, {"card_file_rows": t.card_file_rows, "printing_file_rows": t.printing_file_rows})
