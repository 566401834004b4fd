"""Applies delivered corrections to stored cards and printings, and to the wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.keyed import last_per_key
from pricelake.plans.catalog import LINE, quarantine, typed_card_rows, typed_printing_rows, with_card_key_check
from pricelake.plans.denormalized import denormalize, printings_with_cards, publish, refresh_months, wide_table
from pricelake.schemas import CARD, CARD_PRINTING, TableSpec
from pricelake.session import work_dir
from pricelake.sources.price_store import MonthPartitionedTable
from pricelake.sources.tables import Tables


def corrected(stored: DataFrame, typed: DataFrame, spec: TableSpec) -> DataFrame:
    """The last valid delivery of each key, or else its stored row."""
    valid = typed.filter(F.size("violations") == 0).select(*spec.columns, *LINE)
    first = stored.select(*spec.columns, F.lit("").alias("file_name"), F.lit(-1).cast("long").alias("line_no"))
    return last_per_key(first.unionByName(valid), spec.key, LINE).select(*spec.columns)


def months_touched(prices: DataFrame, before: DataFrame, after: DataFrame) -> list[str]:
    """Months with a price whose printing or card differs; at most one value per calendar month.

    ``before`` and ``after``: rows of ``printings_with_cards``.
    """
    changed = before.exceptAll(after).unionByName(after.exceptAll(before)).select("tcgplayer_id", "foiling").distinct()
    month = F.date_format("snapshot_date", "yyyy-MM")
    return sorted(r[0] for r in prices.join(changed, ["tcgplayer_id", "foiling"], "left_semi").select(month).distinct().collect())


def apply_corrections(
    wide: MonthPartitionedTable,
    path: str,
    cards: DataFrame,
    printings: DataFrame,
    card_rows: DataFrame,
    printing_rows: DataFrame,
    prices: DataFrame,
) -> list[str]:
    """Write the corrected tables under ``path`` and bring ``wide`` up to date; returns its rewritten months.

    ``wide`` was built from ``cards``, ``printings`` and ``prices``. These stay as they are, so
    a stopped run is simply repeated (with a new ``path``). Invalid rows go to ``path``/quarantine
    with a reason. A second run on the corrected tables rewrites no month.
    """
    spark = cards.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{path}/{name}")

    def rejected(typed: DataFrame, name: str) -> None:
        invalid = F.when(F.size("violations") > 0, "invalid")
        quarantine(typed.withColumn("status", invalid)).drop("status").write.parquet(f"{path}/quarantine/{name}")

    typed_cards = typed_card_rows(card_rows)
    rejected(typed_cards, CARD.name)
    new_cards = written(corrected(cards, typed_cards, CARD), CARD.name)
    typed_printings = with_card_key_check(typed_printing_rows(printing_rows), new_cards.select("unique_id")).checkpoint()
    rejected(typed_printings, CARD_PRINTING.name)
    new_printings = written(corrected(printings, typed_printings, CARD_PRINTING), CARD_PRINTING.name)
    months = months_touched(prices, printings_with_cards(printings, cards), printings_with_cards(new_printings, new_cards))
    refresh_months(wide, prices, new_printings, new_cards, months)
    return months


def correct_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide price table after the corrections in the delivered files."""
    t = Tables(spark, base_dir)
    root = work_dir(spark, "corrections")
    publish(spark, f"{root}/wide", t.price_history, t.card_printing, t.card)
    wide = wide_table(spark, f"{root}/wide", denormalize(t.price_history, t.card_printing, t.card))
    apply_corrections(wide, f"{root}/tables", t.card, t.card_printing, t.card_file_rows, t.printing_file_rows, t.price_history)
    return wide.read()
