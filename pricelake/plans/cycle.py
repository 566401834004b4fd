"""One full cycle over everything delivered, with an account of what it changed.

Catalog files come first, then saved price replies, so that new products find their prices
in the wide table. Every step can be repeated: a cycle that was stopped and started again in
the same folder ends with the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from pricelake.plans.catalog import load_catalog_files
from pricelake.plans.denormalized import WIDE_KEY, denormalize, publish, wide_table
from pricelake.plans.replies import load_replies_into
from pricelake.plans.worklist import null_id_items, worklist
from pricelake.schemas import CARD, CARD_PRINTING, PAIR_KEY, PRICE_HISTORY
from pricelake.session import work_dir
from pricelake.sources.price_store import MonthPartitionedTable
from pricelake.sources.tables import Tables


def text_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """A number for the texts and lists in ``columns``; nulls count, also inside lists."""
    parts = [F.lit(0)]
    for c in columns:
        parts += [F.col(c).isNull(), F.col(c)]
        if isinstance(df.schema[c].dataType, ArrayType):
            parts.append(F.transform(c, lambda x: x.isNull()))
    return F.xxhash64(*parts)


def table_changes(name: str, before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row that counts the keys added, changed and removed between two states of a table.

    Keys and values are equal if both are null. Texts and lists take part as a digest of 64
    bits, so that wide rows are compared without being shuffled. Only the two states of one key
    are compared, so a change is overlooked once in 2^64 cases.
    """
    rest = [c for c in before.columns if c not in key]
    long = [c for c in rest if isinstance(before.schema[c].dataType, (StringType, ArrayType))]
    short = [c for c in rest if c not in long]
    values = [f"_v{i}" for i in range(len(short) + 1)]

    def side(df: DataFrame, is_after: bool) -> DataFrame:
        found = [*map(F.col, short), text_digest(df, long)]
        return df.select(*key, *(v.alias(n) for v, n in zip(found, values, strict=True)), F.lit(is_after).alias("_after"))

    old, new = ~F.col("_after"), F.col("_after")
    # Hardly a key repeats within a table, so combining rows before the shuffle would fill each
    # task with a state for every key and save nothing. Here rows are only sorted, after it: the
    # running values of a key's last row are those of the key.
    of_key = Window.partitionBy(*key).orderBy("_after")
    so_far = of_key.rowsBetween(Window.unboundedPreceding, 0)
    found = {"was": F.count_if(old), "is": F.count_if(new)}
    for v in values:
        found |= {f"old{v}": F.max(F.when(old, F.col(v))), f"new{v}": F.max(F.when(new, F.col(v)))}
    keys = (
        side(before, False)
        .unionByName(side(after, True))
        .select(*(c.over(so_far).alias(n) for n, c in found.items()), F.lead(F.lit(False), 1, True).over(of_key).alias("_last"))
        .filter("_last")
    )
    differs = reduce(Column.__or__, (~F.col(f"old{v}").eqNullSafe(F.col(f"new{v}")) for v in values))
    return keys.agg(
        F.coalesce(F.sum("was"), F.lit(0)).alias("rows_before"),
        F.count_if(F.col("was") == 0).alias("added"),
        F.count_if((F.col("was") > 0) & (F.col("is") > 0) & differs).alias("changed"),
        F.count_if(F.col("is") == 0).alias("removed"),
        F.coalesce(F.sum("is"), F.lit(0)).alias("rows_after"),
    ).select(F.lit(name).alias("table_name"), "*")


def run_cycle(
    spark: SparkSession, root: str, card_rows: DataFrame, printing_rows: DataFrame, replies: DataFrame
) -> dict[str, DataFrame]:
    """Load deliveries into the card, printing and price tables under ``root`` and derive the rest.

    Also written there: the published wide table, the next worklist, its rows that can't be
    requested for want of a product id (``null_id_worklist``), and what was rejected, with
    reasons (``quarantine``). Returns the five tables by name.
    """
    load_catalog_files(spark, root, card_rows, printing_rows, "skip", f"{root}/quarantine")
    history = MonthPartitionedTable(spark, f"{root}/{PRICE_HISTORY.name}")
    history.create()
    load_replies_into(history, replies, only_changed=True, quarantine=f"{root}/quarantine/price_points")
    cards, printings = (spark.read.schema(s.schema).parquet(f"{root}/{s.name}") for s in (CARD, CARD_PRINTING))
    prices = history.read()

    wide_path = f"{root}/denormalized_prices"
    publish(spark, wide_path, prices, printings, cards)
    todo = worklist(printings, prices)
    todo.write.mode("overwrite").parquet(f"{root}/price_worklist")
    todo = spark.read.schema(todo.schema).parquet(f"{root}/price_worklist")
    null_id_items(todo).write.mode("overwrite").parquet(f"{root}/null_id_worklist")
    return {
        CARD.name: cards,
        CARD_PRINTING.name: printings,
        PRICE_HISTORY.name: prices,
        "denormalized_prices": wide_table(spark, wide_path, denormalize(prices, printings, cards)).read(),
        "price_worklist": todo,
    }


def refresh_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run one cycle on a copy of the stored tables; return what it changed in each table."""
    t = Tables(spark, base_dir)
    root = work_dir(spark, "warehouse")
    before = {
        CARD.name: t.card.select(*CARD.columns),
        CARD_PRINTING.name: t.card_printing.select(*CARD_PRINTING.columns),
        PRICE_HISTORY.name: t.price_history.select(*PRICE_HISTORY.columns),
        "denormalized_prices": denormalize(t.price_history, t.card_printing, t.card),
        "price_worklist": worklist(t.card_printing, t.price_history),
    }
    for name in (CARD.name, CARD_PRINTING.name):
        before[name].write.parquet(f"{root}/{name}")
    MonthPartitionedTable(spark, f"{root}/{PRICE_HISTORY.name}").create(t.price_history)
    after = run_cycle(spark, root, t.card_file_rows, t.printing_file_rows, t.price_replies)
    keys = {
        CARD.name: CARD.key,
        CARD_PRINTING.name: CARD_PRINTING.key,
        PRICE_HISTORY.name: PRICE_HISTORY.key,
        "denormalized_prices": WIDE_KEY,
        "price_worklist": PAIR_KEY,
    }
    return reduce(DataFrame.unionByName, (table_changes(k, before[k], after[k], keys[k]) for k in keys))
