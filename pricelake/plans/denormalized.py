"""The published wide price table: every stored price × each printing of its product
and finish × that printing's card."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.session import work_dir
from pricelake.sources.price_store import MONTH, MonthLog, MonthPartitionedTable
from pricelake.sources.tables import Tables

PRINTING_COLUMNS = [
    "card_id",
    "set_printing_unique_id",
    "set_id",
    "edition",
    "rarity",
    "art_variations",
    "artists",
    "expansion_slot",
    "flavor_text",
    "image_url",
    "image_rotation_degrees",
]
CARD_COLUMNS = [
    "name",
    "color",
    "pitch",
    "cost",
    "power",
    "defense",
    "types",
    "functional_text",
]
PRICE_COLUMNS = ["tcgplayer_id", "foiling", "condition", "snapshot_date", "price"]
WIDE_COLUMNS = (
    PRICE_COLUMNS
    + ["card_printing_unique_id"]
    + PRINTING_COLUMNS
    + ["card_unique_id"]
    + CARD_COLUMNS
)


def printings_with_cards(printings: DataFrame, cards: DataFrame) -> DataFrame:
    """Printing columns joined to their card; printings without a card drop out."""
    p = printings.select(
        F.col("unique_id").alias("card_printing_unique_id"),
        "card_unique_id",
        "tcgplayer_id",
        "foiling",
        *PRINTING_COLUMNS,
    ).filter(
        F.col("tcgplayer_id").isNotNull()
        & F.col("foiling").isNotNull()
        & F.col("card_unique_id").isNotNull()
    )
    c = cards.select(F.col("unique_id").alias("card_unique_id"), *CARD_COLUMNS)
    return p.join(c, "card_unique_id", "inner")


def denormalize(prices: DataFrame, printings: DataFrame, cards: DataFrame) -> DataFrame:
    """Inner joins on (tcgplayer_id, foiling) and on the printing's card key.

    The dimension side (printings with their card) is joined first: it is bounded by
    the catalog, while prices grow with time. The fan-out of pairs shared by several
    printings is part of the result; nothing is deduplicated. The dimension
    side is never broadcast: small as a file, its texts take hundreds of megabytes once read.
    """
    dims = printings_with_cards(printings, cards)
    facts = prices.select(*PRICE_COLUMNS)
    return facts.join(dims.hint("merge"), ["tcgplayer_id", "foiling"], "inner").select(*WIDE_COLUMNS)


def denormalized_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the wide price table of ``price_history``, ``card_printing`` and ``card``;
    returns what was published."""
    t = Tables(spark, base_dir)
    sources = t.price_history, t.card_printing, t.card
    path = work_dir(spark, "published") + "/wide_prices"
    publish(spark, path, *sources)
    return wide_table(spark, path, denormalize(*sources)).read()


WIDE_KEY = ["tcgplayer_id", "foiling", "condition", "snapshot_date", "card_printing_unique_id"]


def wide_table(spark: SparkSession, path: str, like: DataFrame) -> MonthPartitionedTable:
    """The published wide table, partitioned by snapshot month."""
    return MonthPartitionedTable(spark, path, like.schema, WIDE_KEY)


def publish(spark: SparkSession, path: str, prices: DataFrame, printings: DataFrame, cards: DataFrame) -> None:
    """Replace the published wide table in full; the old one stays until the new one is
    complete, and a stop while months are exchanged is made good by the next writer."""
    rows = denormalize(prices, printings, cards)
    table = wide_table(spark, path, rows)
    table.recover()
    if table.exists():
        table.replace_months(rows)
    else:
        table.create(rows)


def refresh_months(
    table: MonthPartitionedTable,
    prices: DataFrame,
    printings: DataFrame,
    cards: DataFrame,
    months: list[str],
) -> None:
    """Rebuild only ``months`` of the published wide table from the current prices
    (pass the prices of those months, read with partition pruning).

    Printings and cards are unchanged, so a month of the wide table depends only on
    the same month of the price table; rebuilding the months whose prices changed
    ends equal to a full rebuild.
    """
    if not months:
        return
    in_months = F.date_format("snapshot_date", "yyyy-MM").isin(months)
    table.replace_months(denormalize(prices.filter(in_months), printings, cards), months)


def refresh_changed(
    table: MonthPartitionedTable,
    history: MonthPartitionedTable,
    printings: DataFrame,
    cards: DataFrame,
    changes: MonthLog,
) -> list[str]:
    """Rebuild the months of the wide table that ``changes`` holds as pending; returns them.

    Months replaced by a load that was stopped later are among them.
    """
    months = changes.pending()
    prices = history.read_with_month().filter(F.col(MONTH).isin(months)).drop(MONTH)
    refresh_months(table, prices, printings, cards, months)
    changes.note(months, refreshed=True)
    return months


def incremental_denormalized_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load saved replies into price history, then refresh the published wide table
    only in the months whose prices changed; returns the refreshed wide table."""
    from pricelake.plans.replies import load_replies_into

    t = Tables(spark, base_dir)
    root = work_dir(spark, "wide-refresh")
    history = MonthPartitionedTable(spark, f"{root}/price_history")
    history.create(t.price_history)
    publish(spark, f"{root}/wide", history.read(), t.card_printing, t.card)
    wide = wide_table(spark, f"{root}/wide", denormalize(history.read(), t.card_printing, t.card))
    changes = MonthLog(spark, f"{root}/changed_months")
    load_replies_into(history, t.price_replies, only_changed=True, changes=changes)
    refresh_changed(wide, history, t.card_printing, t.card, changes)
    return wide.read()
