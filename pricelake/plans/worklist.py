"""Which products still need prices, why others do not, and the request batches.

A card code (``card_id``) groups the finishes and editions of one card in a set.
Only printings holding the best finish of their card code are priced; the best
finish is taken over all printings of the code *before* the rarity and set
filters, so a better-finished printing that fails those filters still hides its
siblings, and there is no fallback to the next finish.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.finishes import FINISH_LABELS, finish_label, finish_rank
from pricelake.functions.values import id_to_text
from pricelake.operators.batching import fixed_size_batches, global_index
from pricelake.operators.joins import not_in_pairs, pairs_dropped_by_not_in
from pricelake.session import work_dir
from pricelake.sources.price_store import MonthPartitionedTable
from pricelake.sources.priced_pairs import PricedPairs, unpriced
from pricelake.sources.tables import Tables

# Rarities and sets whose products are priced by default.
WANTED_RARITIES = ("M", "L", "F")
WANTED_SETS = ("SEA", "SUP", "PEN", "MPG")
# Fields sent with every requested item: condition and length of history.
REQUEST_CONDITION = "Near Mint"
REQUEST_DURATION = "1y"


def with_finish_rank(printings: DataFrame) -> DataFrame:
    return printings.withColumn("finish_rank", finish_rank(F.col("foiling")))


def best_finish(printings: DataFrame) -> DataFrame:
    """Printings with a non-null card code whose finish rank is the code's minimum (ties kept).

    The minimum is a partially aggregated group-by (one row per card code) joined back
    with a left semi join; AQE broadcasts it when its measured size allows.
    """
    ranked = with_finish_rank(printings).filter(F.col("card_id").isNotNull())
    best = ranked.groupBy("card_id").agg(F.min("finish_rank").alias("finish_rank"))
    return ranked.join(best, ["card_id", "finish_rank"], "left_semi")


def _wanted(df: DataFrame, rarities: Sequence[str], sets: Sequence[str]) -> DataFrame:
    return df.filter(F.col("rarity").isin(list(rarities)) & F.col("set_id").isin(list(sets)))


def wanted_pairs(
    printings: DataFrame, rarities: Sequence[str] = WANTED_RARITIES, sets: Sequence[str] = WANTED_SETS
) -> DataFrame:
    """Distinct (tcgplayer_id, foiling) of the wanted best-finish printings, priced or not."""
    return _wanted(best_finish(printings), rarities, sets).select("tcgplayer_id", "foiling").distinct()


def worklist(
    printings: DataFrame,
    prices: DataFrame,
    rarities: Sequence[str] = WANTED_RARITIES,
    sets: Sequence[str] = WANTED_SETS,
) -> DataFrame:
    """Distinct (tcgplayer_id, foiling) of wanted best-finish printings not yet priced.

    "Not yet priced" is SQL ``NOT IN`` against the stored pairs, NULLs included; one
    stored price of any day or condition removes a pair for good.
    """
    return not_in_pairs(wanted_pairs(printings, rarities, sets), prices, "tcgplayer_id", "foiling")


def best_finish_printings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per card code, the printings that hold its best finish."""
    t = Tables(spark, base_dir)
    return best_finish(t.card_printing).select("unique_id", "card_id", "foiling", "finish_rank")


def price_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product id and finish pairs that need a price."""
    t = Tables(spark, base_dir)
    return worklist(t.card_printing, t.price_history)


def exclusion_reasons(
    printings: DataFrame,
    prices: DataFrame,
    rarities: Sequence[str] = WANTED_RARITIES,
    sets: Sequence[str] = WANTED_SETS,
) -> DataFrame:
    """For each wanted printing, the first reason it is not listed, or ``listed``."""
    ranked = with_finish_rank(printings)
    minimum = (
        ranked.filter(F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(F.min("finish_rank").alias("min_rank"))
    )
    wanted = _wanted(ranked, rarities, sets).join(minimum, "card_id", "left")
    best = wanted.filter(
        F.col("card_id").isNotNull() & (F.col("finish_rank") == F.col("min_rank"))
    )
    pairs = best.select("tcgplayer_id", "foiling").distinct()
    dropped = pairs_dropped_by_not_in(pairs, prices, "tcgplayer_id", "foiling").select(
        F.col("tcgplayer_id").alias("_id"), F.col("foiling").alias("_f"), F.lit(True).alias("_dropped")
    )
    joined = wanted.join(
        dropped,
        F.col("tcgplayer_id").eqNullSafe(F.col("_id")) & F.col("foiling").eqNullSafe(F.col("_f")),
        "left",
    )
    reason = (
        F.when(F.col("card_id").isNull(), "null_card_id")
        .when(F.col("finish_rank") > F.col("min_rank"), "not_best_finish")
        .when(F.col("_dropped"), "priced")
        .otherwise("listed")
    )
    return joined.select("unique_id", reason.alias("reason"))


def worklist_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why wanted printings are (or are not) on the price worklist."""
    t = Tables(spark, base_dir)
    return exclusion_reasons(t.card_printing, t.price_history)


def worklist_delta(printings: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Pairs that left (``removed``) or entered (``added``) the worklist between two
    states of price history; NULL parts compare as equal."""
    old = worklist(printings, before).select(
        F.col("tcgplayer_id").alias("_old_id"), F.col("foiling").alias("_old_f"), F.lit(True).alias("_was")
    )
    new = worklist(printings, after).select("tcgplayer_id", "foiling", F.lit(True).alias("_is"))
    same = F.col("tcgplayer_id").eqNullSafe(F.col("_old_id")) & F.col("foiling").eqNullSafe(F.col("_old_f"))
    joined = new.join(old, same, "full_outer")
    return joined.select(
        F.coalesce("tcgplayer_id", "_old_id").alias("tcgplayer_id"),
        F.coalesce("foiling", "_old_f").alias("foiling"),
        F.when(F.col("_was").isNull(), "added").when(F.col("_is").isNull(), "removed")
        .alias("change"),
    ).filter(F.col("change").isNotNull())


def worklist_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How loading the saved replies changes the worklist: pairs it removes (now
    priced) and pairs it adds."""
    from pricelake.plans.replies import history_after_replies

    t = Tables(spark, base_dir)
    after = history_after_replies(t.price_history, t.price_replies)
    return worklist_delta(t.card_printing, t.price_history, after)


def worklist_after_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price worklist once the saved replies are loaded, from the index of priced pairs.

    The load keeps the index up to date, so the worklist reads price history only in the
    months that the index names for a wanted pair.
    """
    from pricelake.plans.replies import load_replies_into

    t = Tables(spark, base_dir)
    root = work_dir(spark, "priced-pairs")
    history = MonthPartitionedTable(spark, f"{root}/price_history")
    history.create(t.price_history)
    index = PricedPairs(spark, f"{root}/priced_pairs")
    index.add(history.read())
    load_replies_into(history, t.price_replies, only_changed=True, index=index)
    return unpriced(wanted_pairs(t.card_printing), index, history)


def null_id_items(items: DataFrame) -> DataFrame:
    """Worklist rows that cannot be requested because their product id is NULL."""
    return items.filter(F.col("tcgplayer_id").isNull())


def null_id_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worklist pairs whose product id is NULL: reported, never requested."""
    t = Tables(spark, base_dir)
    return null_id_items(worklist(t.card_printing, t.price_history))


def request_batches(
    items: DataFrame, n: int = 10, labels: dict[str, str] = FINISH_LABELS, first_by: Sequence[Column] = ()
) -> DataFrame:
    """Ordered request batches of ``n`` items as JSON request bodies.

    Items are ordered by ``first_by``, id, then finish with NULL last, numbered exactly
    across partitions, and grouped ``n`` per batch; a batch never holds more than ``n``
    items, so collecting one batch is bounded.
    """
    sendable = items.filter(F.col("tcgplayer_id").isNotNull())
    indexed = global_index(
        sendable, [*first_by, F.col("tcgplayer_id").asc(), F.col("foiling").asc_nulls_last()]
    )
    item = F.struct(
        id_to_text(F.col("tcgplayer_id")).alias("tcgplayerId"),
        F.lit(REQUEST_CONDITION).alias("condition"),
        F.lit(REQUEST_DURATION).alias("priceHistoryDuration"),
        finish_label(F.col("foiling"), labels).alias("printing"),
    )
    return (
        fixed_size_batches(indexed, n)
        .groupBy("batch_no")
        .agg(
            F.count(F.lit(1)).cast("int").alias("items"),
            F.array_sort(F.collect_list(F.struct(F.col("index"), item.alias("item")))).alias("_items"),
        )
        .select(
            "batch_no",
            "items",
            F.to_json(F.transform("_items", lambda x: x["item"])).alias("request"),
        )
    )


def price_request_batches(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The worklist as request batches of ``n`` items."""
    t = Tables(spark, base_dir)
    return request_batches(worklist(t.card_printing, t.price_history), n)


def aging_pairs(printings: DataFrame, prices: DataFrame, days: int = 7) -> DataFrame:
    """Requestable pairs of the catalog that have prices, but no Near Mint snapshot of the
    last ``days`` days of the table; ``latest`` is their last one, if any."""
    near_mint_day = F.when(F.col("condition") == REQUEST_CONDITION, F.col("snapshot_date"))
    latest = (
        prices.filter(F.col("foiling").isin(list(FINISH_LABELS)))
        .groupBy("tcgplayer_id", "foiling")
        .agg(F.max(near_mint_day).alias("latest"))
    )
    newest = prices.select(F.max("snapshot_date")).scalar()
    due = latest.filter(F.col("latest").isNull() | (F.col("latest") < F.date_sub(newest, days)))
    return due.join(printings.select("tcgplayer_id", "foiling"), ["tcgplayer_id", "foiling"], "left_semi")


def price_refresh_requests(spark: SparkSession, base_dir: str, days: int = 7, n: int = 10) -> DataFrame:
    """Requests that renew aging prices, those without a Near Mint price and the oldest first.

    The worklist holds only pairs that never had a price, so without these requests a
    price stays as it was on the day of its backfill.
    """
    t = Tables(spark, base_dir)
    due = aging_pairs(t.card_printing, t.price_history, days)
    return request_batches(due, n, first_by=[F.col("latest").asc_nulls_first()])


BEST_FINISH_PRINTINGS_SQL = """
WITH r AS (
  SELECT unique_id, card_id, foiling,
         CASE foiling WHEN 'S' THEN 0 WHEN 'R' THEN 1 WHEN 'C' THEN 2 WHEN 'G' THEN 3 ELSE 4 END AS finish_rank
  FROM card_printing WHERE card_id IS NOT NULL)
SELECT unique_id, card_id, foiling, finish_rank FROM r
WHERE (card_id, finish_rank) IN (SELECT card_id, min(finish_rank) FROM r GROUP BY card_id)
"""

WORKLIST_EXCLUSIONS_SQL = """
WITH r AS (
  SELECT *, CASE foiling WHEN 'S' THEN 0 WHEN 'R' THEN 1 WHEN 'C' THEN 2 WHEN 'G' THEN 3 ELSE 4 END AS finish_rank
  FROM card_printing),
m AS (SELECT card_id, min(finish_rank) AS mr FROM r WHERE card_id IS NOT NULL GROUP BY card_id),
w AS (SELECT r.*, m.mr FROM r LEFT JOIN m ON r.card_id = m.card_id
      WHERE r.rarity IN ('M', 'L', 'F') AND r.set_id IN ('SEA', 'SUP', 'PEN', 'MPG'))
SELECT unique_id,
       CASE WHEN card_id IS NULL THEN 'null_card_id'
            WHEN finish_rank > mr THEN 'not_best_finish'
            WHEN (tcgplayer_id, foiling) NOT IN (SELECT DISTINCT tcgplayer_id, foiling FROM price_history) THEN 'listed'
            ELSE 'priced' END AS reason
FROM w
"""
