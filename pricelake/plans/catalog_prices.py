"""Analytics that combine the catalog (sets, cards) with stored prices.

A pair (tcgplayer_id, foiling) belongs to a set when some printing of the set has
that pair. Set membership is one row per (set, pair), bounded by the catalog; the
price fact is reduced per pair (partial aggregation) before it meets it.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from pricelake.plans.series import newest_day
from pricelake.schemas import PAIR_KEY
from pricelake.sources.tables import Tables

NEAR_MINT = "Near Mint"


def _has_pair(df: DataFrame) -> DataFrame:
    return df.filter(F.col("tcgplayer_id").isNotNull() & F.col("foiling").isNotNull())


def set_membership(printings: DataFrame) -> DataFrame:
    return (
        _has_pair(printings.filter(F.col("set_id").isNotNull()))
        .select("set_id", *PAIR_KEY)
        .distinct()
    )


def near_mint_priced(prices: DataFrame) -> DataFrame:
    return prices.filter((F.col("condition") == NEAR_MINT) & F.col("price").isNotNull())


def current_prices(prices: DataFrame) -> DataFrame:
    """Per pair, the Near Mint price at its latest priced day."""
    return near_mint_priced(prices).groupBy(*PAIR_KEY).agg(F.max_by(F.col("price"), F.col("snapshot_date")).alias("price"))


def set_price_index(prices: DataFrame, printings: DataFrame) -> DataFrame:
    return (
        near_mint_priced(prices)
        .select(*PAIR_KEY, F.col("snapshot_date"), F.col("price"))
        .join(set_membership(printings), PAIR_KEY)
        .groupBy("set_id", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("pairs"), F.sum(F.col("price")).alias("total_price"))
    )


def set_price_quantiles(prices: DataFrame, printings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of current prices per set (rank error about n/accuracy)."""
    q = F.percentile_approx(F.col("price"), [0.5, 0.9, 0.99], accuracy)
    return (
        current_prices(prices)
        .join(set_membership(printings), PAIR_KEY)
        .groupBy("set_id")
        .agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
        .select(
            "set_id",
            "pairs",
            *[F.col("_q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
        )
    )


def movers(prices: DataFrame, printings: DataFrame, k: int = 10, days: int = 30) -> DataFrame:
    """Top ``k`` pairs per set by Near Mint price change over the last ``days`` days.

    The per-set ranking keeps only ``k`` rows per set; Spark applies that limit
    inside each task before the shuffle (window group limit), so a set holding a
    third of all pairs still sends only ``k`` candidates per task.
    """
    newest = newest_day(prices)
    start_day = F.when(F.col("snapshot_date") <= F.date_sub(newest, days), F.col("snapshot_date"))
    ends = near_mint_priced(prices).filter(F.col("snapshot_date") <= newest).groupBy(*PAIR_KEY).agg(
        F.max_by(F.col("price"), F.col("snapshot_date")).alias("end_price"),
        F.max_by(F.col("price"), start_day).alias("start_price"),
    )
    # Ranked on the exact decimal ratio, so equal moves tie exactly and fall back to
    # the id and finish order; reported as a double.
    changes = ends.filter(
        F.col("start_price").isNotNull() & (F.col("start_price") != 0)
    ).withColumn("_exact", F.col("end_price") / F.col("start_price") - F.lit(1)).withColumn(
        "change", F.col("_exact").cast("double")
    )
    w = Window.partitionBy("set_id").orderBy(
        F.col("_exact").desc(), F.col("tcgplayer_id").asc(), F.col("foiling").asc()
    )
    return (
        changes.join(set_membership(printings), PAIR_KEY)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            "set_id",
            F.col("rank").cast("int"),
            *PAIR_KEY,
            "start_price",
            "end_price",
            "change",
        )
    )


def release_curve(prices: DataFrame, printings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per set and day since the set's first priced Near Mint snapshot: priced pairs,
    approximate median and mean Near Mint price of the set's pairs that day."""
    rows = (
        near_mint_priced(prices)
        .select(*PAIR_KEY, "snapshot_date", "price")
        .join(set_membership(printings), PAIR_KEY)
    )
    first = rows.groupBy("set_id").agg(F.min("snapshot_date").alias("_first"))
    return (
        rows.join(first, "set_id")
        .withColumn("age_days", F.datediff("snapshot_date", "_first").cast("int"))
        .groupBy("set_id", "age_days")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.percentile_approx("price", 0.5, accuracy).cast("decimal(10,2)").alias("median_price"),
            F.avg(F.col("price").cast("double")).alias("mean_price"),
        )
    )


def set_release_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each set's Near Mint prices move with the days since its first priced day."""
    t = Tables(spark, base_dir)
    return release_curve(t.price_history, t.card_printing)


def card_ranges(cards: DataFrame, printings: DataFrame, prices: DataFrame) -> DataFrame:
    card_pairs = (
        _has_pair(printings.filter(F.col("card_unique_id").isNotNull()))
        .select("card_unique_id", *PAIR_KEY)
        .distinct()
    )
    per_card = (
        card_pairs.join(current_prices(prices), PAIR_KEY)
        .groupBy("card_unique_id")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.min(F.col("price")).alias("min_price"),
            F.max(F.col("price")).alias("max_price"),
        )
    )
    return cards.select("unique_id", "name").join(
        per_card.withColumnRenamed("card_unique_id", "unique_id"), "unique_id"
    )


def coverage_by_set(printings: DataFrame, prices: DataFrame) -> DataFrame:
    stored = prices.select(*PAIR_KEY).distinct().withColumn("_priced", F.lit(1))
    return (
        printings.filter(F.col("set_id").isNotNull())
        .select("set_id", *PAIR_KEY)
        .join(stored, PAIR_KEY, "left")
        .groupBy("set_id")
        .agg(F.count(F.lit(1)).alias("printings"), F.count("_priced").alias("priced"))
        .withColumn("share", F.col("priced").cast("double") / F.col("printings").cast("double"))
    )


def orphans(prices: DataFrame, printings: DataFrame) -> DataFrame:
    return (
        prices.groupBy(*PAIR_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(F.col("snapshot_date")).alias("first_date"),
            F.max(F.col("snapshot_date")).alias("last_date"),
        )
        .join(_has_pair(printings).select(*PAIR_KEY).distinct(), PAIR_KEY, "left_anti")
    )


def shared_pairs(printings: DataFrame, prices: DataFrame) -> DataFrame:
    shared = (
        _has_pair(printings)
        .groupBy(*PAIR_KEY)
        .agg(F.count(F.lit(1)).alias("printings"))
        .filter(F.col("printings") >= 2)
    )
    rows = (
        prices.join(shared.select(*PAIR_KEY), PAIR_KEY, "left_semi")
        .groupBy(*PAIR_KEY)
        .agg(F.count(F.lit(1)).alias("price_rows"))
    )
    return (
        shared.join(rows, PAIR_KEY, "left")
        .fillna(0, subset=["price_rows"])
        .withColumn("joined_rows", F.col("printings") * F.col("price_rows"))
    )


def type_counts(cards: DataFrame) -> DataFrame:
    types = F.array_distinct(F.filter(F.col("types"), lambda x: x.isNotNull()))
    return (
        cards.select(F.explode(types).alias("type"))
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("cards"))
    )


def rarity_cube(printings: DataFrame) -> DataFrame:
    return (
        printings.cube("set_id", "rarity", "foiling")
        .agg(F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).alias("printings"))
        .select("set_id", "rarity", "foiling", "level", "printings")
    )


def normalize_name(name: str | None) -> str | None:
    """NFKC, full case folding, trimmed, inner white-space runs collapsed to one space."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", name).casefold().split())


@pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    return names.map(normalize_name)


def duplicate_names(cards: DataFrame) -> DataFrame:
    keyed = cards.select("unique_id", name_key(F.col("name")).alias("name_key"), "pitch")
    return (
        keyed.groupBy("name_key", "pitch")
        .agg(
            F.count(F.lit(1)).alias("cards"),
            F.array_sort(F.collect_list("unique_id")).alias("unique_ids"),
        )
        .filter(F.col("cards") >= 2)
    )


def daily_set_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per set and day: priced Near Mint pairs and the sum of their prices."""
    t = Tables(spark, base_dir)
    return set_price_index(t.price_history, t.card_printing)


def approx_price_quantiles(spark, base_dir):
    """Approximate p50/p90/p99 of current Near Mint prices per set."""
    t = Tables(spark, base_dir)
    return set_price_quantiles(t.price_history, t.card_printing)


def top_movers_per_set(spark, base_dir, k: int = 10, days: int = 30):
    """Pairs whose Near Mint price rose most over the last ``days`` days, per set."""
    t = Tables(spark, base_dir)
    return movers(t.price_history, t.card_printing, k, days)


def card_price_range(spark, base_dir):
    """Lowest and highest current Near Mint price per card."""
    t = Tables(spark, base_dir)
    return card_ranges(t.card, t.card_printing, t.price_history)


def price_coverage_by_set(spark, base_dir):
    """Printings per set and how many of them have any stored price."""
    t = Tables(spark, base_dir)
    return coverage_by_set(t.card_printing, t.price_history)


def orphan_prices(spark, base_dir):
    """Stored price pairs that match no printing (dropped by the wide table)."""
    t = Tables(spark, base_dir)
    return orphans(t.price_history, t.card_printing)


def shared_product_fanout(spark, base_dir):
    """Pairs shared by several printings and the joined rows they add to the wide table."""
    t = Tables(spark, base_dir)
    return shared_pairs(t.card_printing, t.price_history)


def card_type_counts(spark, base_dir):
    """Stored cards per card type."""
    return type_counts(Tables(spark, base_dir).card)


def set_rarity_finish_cube(spark, base_dir):
    """Printing counts for every grouping of set, rarity and finish."""
    return rarity_cube(Tables(spark, base_dir).card_printing)


def duplicate_card_names(spark, base_dir):
    """Cards sharing a normalized name and pitch under different keys."""
    return duplicate_names(Tables(spark, base_dir).card)


_MEMBERSHIP_SQL = """
m AS (SELECT DISTINCT set_id, tcgplayer_id, foiling FROM card_printing
      WHERE set_id IS NOT NULL AND tcgplayer_id IS NOT NULL AND foiling IS NOT NULL)"""

_CURRENT_SQL = """
cur AS (SELECT tcgplayer_id, foiling, arg_max(price, snapshot_date) AS price FROM price_history
        WHERE condition = 'Near Mint' AND price IS NOT NULL GROUP BY ALL)"""

DAILY_SET_PRICE_INDEX_SQL = f"""
WITH {_MEMBERSHIP_SQL}
SELECT m.set_id, p.snapshot_date, count(*) AS pairs, sum(p.price) AS total_price
FROM price_history p JOIN m ON p.tcgplayer_id = m.tcgplayer_id AND p.foiling = m.foiling
WHERE p.condition = 'Near Mint' AND p.price IS NOT NULL GROUP BY ALL
"""

CARD_PRICE_RANGE_SQL = f"""
WITH {_CURRENT_SQL},
cp AS (SELECT DISTINCT card_unique_id, tcgplayer_id, foiling FROM card_printing
       WHERE card_unique_id IS NOT NULL AND tcgplayer_id IS NOT NULL AND foiling IS NOT NULL)
SELECT c.unique_id, c.name, count(*) AS pairs, min(cur.price) AS min_price, max(cur.price) AS max_price
FROM card c JOIN cp ON cp.card_unique_id = c.unique_id
JOIN cur ON cur.tcgplayer_id = cp.tcgplayer_id AND cur.foiling = cp.foiling
GROUP BY c.unique_id, c.name
"""

TOP_MOVERS_PER_SET_SQL = f"""
WITH {_MEMBERSHIP_SQL},
d AS (SELECT max(snapshot_date) AS d FROM price_history),
nm AS (SELECT * FROM price_history WHERE condition = 'Near Mint' AND price IS NOT NULL),
e AS (SELECT tcgplayer_id, foiling, arg_max(price, snapshot_date) AS end_price,
             arg_max(price, snapshot_date) FILTER (WHERE snapshot_date <= (SELECT d FROM d) - 30) AS start_price
      FROM nm GROUP BY ALL),
c AS (SELECT *, CAST(end_price AS DOUBLE) / CAST(start_price AS DOUBLE) - 1 AS change
      FROM e WHERE start_price IS NOT NULL AND start_price <> 0),
r AS (SELECT m.set_id, c.*, row_number() OVER (PARTITION BY m.set_id ORDER BY change DESC,
             c.tcgplayer_id, c.foiling) AS rank
      FROM c JOIN m ON c.tcgplayer_id = m.tcgplayer_id AND c.foiling = m.foiling)
SELECT set_id, CAST(rank AS INTEGER) AS rank, tcgplayer_id, foiling, start_price, end_price, change
FROM r WHERE rank <= 10
"""

PRICE_COVERAGE_BY_SET_SQL = """
WITH s AS (SELECT DISTINCT tcgplayer_id, foiling FROM price_history)
SELECT cp.set_id, count(*) AS printings, count(s.tcgplayer_id) AS priced,
       count(s.tcgplayer_id) / count(*) AS share
FROM card_printing cp LEFT JOIN s ON cp.tcgplayer_id = s.tcgplayer_id AND cp.foiling = s.foiling
WHERE cp.set_id IS NOT NULL GROUP BY cp.set_id
"""

ORPHAN_PRICES_SQL = """
SELECT tcgplayer_id, foiling, count(*) AS rows, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM price_history p
WHERE NOT EXISTS (SELECT 1 FROM card_printing cp WHERE cp.tcgplayer_id = p.tcgplayer_id AND cp.foiling = p.foiling)
GROUP BY ALL
"""

SHARED_PRODUCT_FANOUT_SQL = """
WITH s AS (SELECT tcgplayer_id, foiling, count(*) AS printings FROM card_printing
           WHERE tcgplayer_id IS NOT NULL AND foiling IS NOT NULL GROUP BY ALL HAVING count(*) >= 2),
r AS (SELECT tcgplayer_id, foiling, count(*) AS price_rows FROM price_history GROUP BY ALL)
SELECT s.tcgplayer_id, s.foiling, s.printings, coalesce(r.price_rows, 0) AS price_rows,
       s.printings * coalesce(r.price_rows, 0) AS joined_rows
FROM s LEFT JOIN r ON s.tcgplayer_id = r.tcgplayer_id AND s.foiling = r.foiling
"""

CARD_TYPE_COUNTS_SQL = """
SELECT type, count(*) AS cards FROM (
  SELECT DISTINCT unique_id, unnest(types) AS type FROM card) WHERE type IS NOT NULL GROUP BY type
"""

SET_RARITY_FINISH_CUBE_SQL = """
SELECT set_id, rarity, foiling, CAST(grouping(set_id, rarity, foiling) AS INTEGER) AS level, count(*) AS printings
FROM card_printing GROUP BY CUBE (set_id, rarity, foiling)
"""
