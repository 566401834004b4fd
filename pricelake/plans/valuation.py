"""Estimates what printings are worth from the prices of comparable ones.

Comparable are, from loose to close: all products, those of the same finish, of the same
finish and rarity, of the same set too, other products of the same card, and other finishes
of the same product. Each level's mean log price is pulled towards the level above, the
more so the fewer prices it has. A product's own price is taken out of every mean, so known
prices show how good the estimates are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.plans.catalog_prices import current_prices
from pricelake.schemas import PAIR_KEY
from pricelake.sources.tables import Tables

LEVELS = (
    (),
    ("foiling",),
    ("foiling", "rarity"),
    ("foiling", "rarity", "set_id"),
    ("card_unique_id",),
    ("tcgplayer_id",),
)
PULL = 20.0  # prices that the level above counts for


def estimates(printings: DataFrame, prices: DataFrame) -> DataFrame:
    """(tcgplayer_id, foiling, price, estimate) for every product and finish of the catalog.

    ``price`` is the current Near Mint price, null if there is none. Without any other
    price above 0 the estimate is null.
    """
    known = printings.filter(F.col("tcgplayer_id").isNotNull() & F.col("foiling").isNotNull())
    # Products with several printings take their attributes from one of them.
    traits = ("rarity", "set_id", "card_unique_id")
    one = known.groupBy(*PAIR_KEY).agg(F.min(F.struct(*(F.coalesce(c, F.lit("")).alias(c) for c in traits))).alias("_of"))
    pairs = one.select(*PAIR_KEY, "_of.*").join(current_prices(prices), PAIR_KEY, "left")
    rows = pairs.withColumn("_log", F.when(F.col("price") > 0, F.ln(F.col("price").cast("double")))).checkpoint()
    own, own_n = F.coalesce("_log", F.lit(0.0)), F.col("_log").isNotNull().cast("int")
    out = rows.withColumn("_mean", F.lit(None).cast("double"))
    for level in LEVELS:
        totals = rows.groupBy(*level).agg(F.sum("_log").alias("_sum"), F.count("_log").alias("_n"))
        joined = out.join(totals, list(level), "left") if level else out.join(F.broadcast(totals), how="left", on=F.lit(True))
        others, n = F.coalesce("_sum", F.lit(0.0)) - own, F.col("_n") - own_n
        pulled = (others + PULL * F.col("_mean")) / (n + PULL)
        mean = F.coalesce(pulled, F.when(n > 0, others / n)) if not level else pulled
        out = joined.withColumn("_mean", mean).drop("_sum", "_n")
    return out.select(*PAIR_KEY, "price", F.exp("_mean").alias("estimate"))


def estimate_missing_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """A Near Mint price for every product and finish, priced or not."""
    t = Tables(spark, base_dir)
    return estimates(t.card_printing, t.price_history)
