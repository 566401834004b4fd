"""Analytics over price series. A series is (tcgplayer_id, foiling, condition).

Windows are partitioned by series and ordered by day. A series holds at most one
row per calendar day, so every window partition is bounded by the number of days
in the history, however large the table grows; the per-series sort is the only
shuffle. Everything else is a partially aggregated group-by.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.functions.values import month_start
from pricelake.operators.quality import check_primary_key
from pricelake.schemas import PAIR_KEY, PRICE_KEY, SERIES_KEY
from pricelake.sources.tables import Tables



def _series_window():
    return Window.partitionBy(*SERIES_KEY).orderBy("snapshot_date")


def priced(prices: DataFrame) -> DataFrame:
    return prices.filter(F.col("price").isNotNull())


def newest_day(prices: DataFrame):
    """The greatest snapshot_date of the table, as a scalar subquery column."""
    return prices.select(F.max("snapshot_date")).scalar()


def latest_per_series(prices: DataFrame) -> DataFrame:
    known_day = F.when(F.col("price").isNotNull(), F.col("snapshot_date"))
    return prices.groupBy(*SERIES_KEY).agg(
        F.max(F.col("snapshot_date")).alias("latest_date"),
        F.max_by(F.col("price"), F.col("snapshot_date")).alias("latest_price"),
        F.max(known_day).alias("last_known_date"),
        F.max_by(F.col("price"), known_day).alias("last_known_price"),
    )


def change_events(prices: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Consecutive priced snapshots of a series whose relative change reaches ``threshold``."""
    w = _series_window()
    pairs = priced(prices).select(
        *SERIES_KEY,
        F.lag(F.col("snapshot_date")).over(w).alias("prev_date"),
        F.col("snapshot_date"),
        F.lag(F.col("price")).over(w).alias("prev_price"),
        F.col("price"),
    )
    return moves_from_pairs(pairs, threshold)


def is_move(threshold: float) -> Column:
    """Whether ``price`` differs from ``prev_price`` by ``threshold`` of it or more.

    Decimals are compared without dividing, so the threshold is exact: a move from 1.00
    to 1.20 is a fifth, although the same ratio in floating point is 0.19999999999999996.
    """
    size = F.abs(F.col("price") - F.col("prev_price"))
    return (F.col("prev_price") != 0) & (size >= F.lit(Decimal(str(threshold))) * F.abs("prev_price"))


def moves_from_pairs(pairs: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Keep consecutive (prev_price, price) pairs whose relative change reaches the
    threshold, and add ``change``."""
    return pairs.filter(is_move(threshold)).withColumn("change", (F.col("price") / F.col("prev_price") - 1).cast("double"))


def month_edges(prices: DataFrame) -> DataFrame:
    """Per series and calendar month with a priced row: the first and last priced
    snapshot of the month and their prices."""
    return (
        priced(prices)
        .groupBy(*SERIES_KEY, F.trunc("snapshot_date", "month").alias("_month"))
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.min_by("price", "snapshot_date").alias("first_price"),
            F.max("snapshot_date").alias("last_date"),
            F.max_by("price", "snapshot_date").alias("last_price"),
        )
        .drop("_month")
    )


def gap_fill(prices: DataFrame) -> DataFrame:
    """One row per calendar day between a series' first and last priced day.

    Each priced row expands to the days up to (not including) the next priced row,
    so the price carried forward is always that of the latest priced day.
    """
    nxt = F.lead(F.col("snapshot_date")).over(_series_window())
    spans = priced(prices).select(*SERIES_KEY, F.col("snapshot_date"), F.col("price"), nxt.alias("_next"))
    last_day = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("snapshot_date"))
    return spans.select(
        *SERIES_KEY,
        F.explode(F.sequence(F.col("snapshot_date"), last_day)).alias("day"),
        F.col("price"),
        F.col("snapshot_date"),
    ).select(*SERIES_KEY, "day", "price", (F.col("day") != F.col("snapshot_date")).alias("filled"))


def monthly_summary(prices: DataFrame) -> DataFrame:
    return (
        priced(prices)
        .withColumn("month", month_start(F.col("snapshot_date")))
        .groupBy(*SERIES_KEY, "month")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.min(F.col("price")).alias("min_price"),
            F.max(F.col("price")).alias("max_price"),
            F.avg(F.col("price").cast("double")).alias("avg_price"),
            F.min_by(F.col("price"), F.col("snapshot_date")).alias("first_price"),
            F.max_by(F.col("price"), F.col("snapshot_date")).alias("last_price"),
        )
    )


def volatility(prices: DataFrame) -> DataFrame:
    w = _series_window()
    positive = prices.filter(F.col("price").isNotNull() & (F.col("price") > 0))
    returns = positive.select(
        *SERIES_KEY,
        F.ln(F.col("price").cast("double") / F.lag(F.col("price")).over(w).cast("double")).alias("r"),
    ).filter(F.col("r").isNotNull())
    return (
        returns.groupBy(*SERIES_KEY)
        .agg(
            F.count(F.lit(1)).alias("returns"),
            F.avg("r").alias("mean_return"),
            F.stddev_samp("r").alias("stddev_return"),
        )
        .filter(F.col("returns") >= 2)
    )


def rolling_week(prices: DataFrame, days: int = 7) -> DataFrame:
    w = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.unix_date(F.col("snapshot_date")))
        .rangeBetween(-(days - 1), 0)
    )
    return priced(prices).select(
        *SERIES_KEY,
        F.col("snapshot_date"),
        F.col("price"),
        F.avg(F.col("price").cast("double")).over(w).alias("avg_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("points"),
    )


def outliers(prices: DataFrame, days: int = 7, factor: int = 2) -> DataFrame:
    """Priced snapshots more than ``factor`` times above or below the median of their
    series within ``days`` days on either side, where that window holds 3 prices or more.

    A window holds at most one price for each of its days. Limits are compared in decimals.
    A price within ``factor`` of both ends of its window is within it of the median too, so
    only the few other windows are sorted.
    """
    near = Window.partitionBy(*SERIES_KEY).orderBy(F.unix_date("snapshot_date")).rangeBetween(-days, days)
    in_window = (f("price").over(near).alias(n) for f, n in ((F.collect_list, "_all"), (F.min, "_low"), (F.max, "_high")))
    windows = (
        priced(prices)
        .select(*SERIES_KEY, "snapshot_date", "price", *in_window)
        .filter((F.col("price") > factor * F.col("_low")) | (factor * F.col("price") < F.col("_high")))
        .withColumn("_near", F.sort_array("_all"))
    )
    n = F.size("_near")
    middle = F.get("_near", F.floor((n - 1) / 2).cast("int")) + F.get("_near", F.floor(n / 2).cast("int"))
    far = (2 * F.col("price") > factor * F.col("_twice")) | (2 * factor * F.col("price") < F.col("_twice"))
    return (
        windows.withColumn("_twice", middle)
        .filter((n >= 3) & far)
        .select(*SERIES_KEY, "snapshot_date", "price", (F.col("_twice").cast("double") / 2).alias("median"), n.alias("points"))
    )


def intervals(prices: DataFrame) -> DataFrame:
    """Runs of consecutive snapshots with an equal price (NULL equal to NULL)."""
    w = _series_window()
    starts = prices.select(
        *SERIES_KEY,
        F.col("snapshot_date"),
        F.col("price"),
        F.when(
            F.lag(F.col("snapshot_date")).over(w).isNull() | ~F.col("price").eqNullSafe(F.lag(F.col("price")).over(w)), 1
        ).otherwise(0).alias("_start"),
    )
    runs = starts.withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return runs.groupBy(*SERIES_KEY, "_run").agg(
        F.min(F.col("snapshot_date")).alias("start_date"),
        F.max(F.col("snapshot_date")).alias("end_date"),
        F.min_by(F.col("price"), F.col("snapshot_date")).alias("price"),
        F.count(F.lit(1)).alias("rows"),
    ).drop("_run")


def stale(prices: DataFrame, days: int = 30) -> DataFrame:
    newest = newest_day(prices)
    latest = prices.groupBy(*SERIES_KEY).agg(F.max(F.col("snapshot_date")).alias("latest_date"))
    return latest.filter(F.col("latest_date") < F.date_sub(newest, days)).select(
        *SERIES_KEY,
        "latest_date",
        F.datediff(newest, F.col("latest_date")).cast("int").alias("days_behind"),
    )


def key_violations(prices: DataFrame) -> DataFrame:
    return check_primary_key(prices, PRICE_KEY)


def distinct_priced_per_month(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of priced (id, finish) pairs per month (about 1% error)."""
    return (
        priced(prices)
        .groupBy(month_start(F.col("snapshot_date")).alias("month"))
        .agg(
            F.approx_count_distinct(F.struct(*PAIR_KEY), rsd=rsd)
            .cast("double")
            .alias("distinct_pairs")
        )
    )


def foil_ratios(prices: DataFrame, foils=("R", "C")) -> DataFrame:
    key = ["tcgplayer_id", "condition", "snapshot_date"]
    normal = prices.filter(
        (F.col("foiling") == "S") & F.col("price").isNotNull() & (F.col("price") != 0)
    ).select(*key, F.col("price").alias("_normal"))
    foil = prices.filter(F.col("foiling").isin(list(foils)) & F.col("price").isNotNull())
    return foil.join(normal, key).select(
        *key,
        "foiling",
        (F.col("price").cast("double") / F.col("_normal").cast("double")).alias("ratio"),
    )


def gaps(prices: DataFrame, min_days: int = 2) -> DataFrame:
    """Runs of at least ``min_days`` calendar days without a priced snapshot between
    two priced snapshots of a series: the days a targeted backfill should request."""
    w = _series_window()
    spans = priced(prices).select(
        *SERIES_KEY, F.lag(F.col("snapshot_date")).over(w).alias("_prev"), F.col("snapshot_date")
    )
    missing = F.datediff(F.col("snapshot_date"), F.col("_prev")) - F.lit(1)
    return spans.filter(F.col("_prev").isNotNull() & (missing >= min_days)).select(
        *SERIES_KEY,
        F.date_add(F.col("_prev"), 1).alias("gap_start"),
        F.date_sub(F.col("snapshot_date"), 1).alias("gap_end"),
        missing.cast("int").alias("days"),
    )


def price_gaps(spark: SparkSession, base_dir: str, min_days: int = 2) -> DataFrame:
    """Gaps of ``min_days`` or more unpriced days inside each price series."""
    return gaps(_history(spark, base_dir), min_days)


def condition_ratios(prices: DataFrame, reference: str = "Near Mint") -> DataFrame:
    """Price of every other condition relative to the reference condition of the
    same product, finish and day (reference price non-null and non-zero)."""
    key = ["tcgplayer_id", "foiling", "snapshot_date"]
    ref = prices.filter(
        (F.col("condition") == reference) & F.col("price").isNotNull() & (F.col("price") != 0)
    ).select(*key, F.col("price").alias("_ref"))
    other = prices.filter((F.col("condition") != reference) & F.col("price").isNotNull())
    return other.join(ref, key).select(
        *key,
        "condition",
        (F.col("price").cast("double") / F.col("_ref").cast("double")).alias("ratio"),
    )


def condition_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each condition's price relative to Near Mint, per product, finish and day."""
    return condition_ratios(_history(spark, base_dir))


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).price_history


def latest_price_per_series(spark, base_dir):
    """Each series' latest snapshot and its last known non-null price."""
    return latest_per_series(_history(spark, base_dir))


def price_change_events(spark, base_dir, threshold: float = 0.2):
    """Sharp moves between consecutive priced snapshots of a series."""
    return change_events(_history(spark, base_dir), threshold).select(
        *SERIES_KEY, "prev_date", "snapshot_date", "prev_price", "price", "change"
    )


def price_gap_fill(spark, base_dir):
    """Gap-free daily prices per series, carrying the last price forward."""
    return gap_fill(_history(spark, base_dir))


def monthly_price_summary(spark, base_dir):
    """Per series and month: priced days, low, high, mean, first and last price."""
    return monthly_summary(_history(spark, base_dir))


def series_volatility(spark, base_dir):
    """Spread of day-to-day log returns per series."""
    return volatility(_history(spark, base_dir))


def rolling_week_average(spark, base_dir):
    """Trailing seven-day mean at every priced snapshot."""
    return rolling_week(_history(spark, base_dir))


def price_intervals(spark, base_dir):
    """Series compressed into runs of equal price."""
    return intervals(_history(spark, base_dir))


def stale_series(spark, base_dir, days: int = 30):
    """Series whose last snapshot lags the newest snapshot by more than ``days``."""
    return stale(_history(spark, base_dir), days)


def price_key_check(spark, base_dir):
    """Composite key violations of the stored price table (empty means pass)."""
    return key_violations(_history(spark, base_dir))


def approx_distinct_priced(spark, base_dir):
    """Estimated distinct priced (id, finish) pairs per month."""
    return distinct_priced_per_month(_history(spark, base_dir))


def finish_premium(spark, base_dir):
    """Foil price relative to the normal finish of the same product, condition and day."""
    return foil_ratios(_history(spark, base_dir))


LATEST_PRICE_PER_SERIES_SQL = """
SELECT tcgplayer_id, foiling, condition, max(snapshot_date) AS latest_date,
       arg_max_null(price, snapshot_date) AS latest_price,
       max(snapshot_date) FILTER (WHERE price IS NOT NULL) AS last_known_date,
       arg_max(price, snapshot_date) FILTER (WHERE price IS NOT NULL) AS last_known_price
FROM price_history GROUP BY ALL
"""

PRICE_CHANGE_EVENTS_SQL = """
WITH p AS (
  SELECT tcgplayer_id, foiling, condition, snapshot_date, price,
         lag(snapshot_date) OVER w AS prev_date, lag(price) OVER w AS prev_price
  FROM price_history WHERE price IS NOT NULL
  WINDOW w AS (PARTITION BY tcgplayer_id, foiling, condition ORDER BY snapshot_date))
SELECT tcgplayer_id, foiling, condition, prev_date, snapshot_date, prev_price, price,
       CAST(price AS DOUBLE) / CAST(prev_price AS DOUBLE) - 1 AS change
FROM p WHERE prev_price IS NOT NULL AND prev_price <> 0
  AND abs(price - prev_price) * 5 >= abs(prev_price)
"""

PRICE_GAP_FILL_SQL = """
WITH p AS (
  SELECT tcgplayer_id, foiling, condition, snapshot_date, price,
         lead(snapshot_date) OVER (PARTITION BY tcgplayer_id, foiling, condition ORDER BY snapshot_date) AS nxt
  FROM price_history WHERE price IS NOT NULL)
SELECT tcgplayer_id, foiling, condition, CAST(d AS DATE) AS day, price, CAST(d AS DATE) <> snapshot_date AS filled
FROM p, LATERAL unnest(generate_series(CAST(snapshot_date AS TIMESTAMP),
     CAST(coalesce(nxt - 1, snapshot_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
"""

MONTHLY_PRICE_SUMMARY_SQL = """
SELECT tcgplayer_id, foiling, condition, CAST(date_trunc('month', snapshot_date) AS DATE) AS month,
       count(*) AS days, min(price) AS min_price, max(price) AS max_price,
       avg(CAST(price AS DOUBLE)) AS avg_price,
       arg_min(price, snapshot_date) AS first_price, arg_max(price, snapshot_date) AS last_price
FROM price_history WHERE price IS NOT NULL GROUP BY ALL
"""

SERIES_VOLATILITY_SQL = """
WITH r AS (
  SELECT tcgplayer_id, foiling, condition,
         ln(CAST(price AS DOUBLE) / CAST(lag(price) OVER (PARTITION BY tcgplayer_id, foiling, condition ORDER BY snapshot_date) AS DOUBLE)) AS r
  FROM price_history WHERE price > 0)
SELECT tcgplayer_id, foiling, condition, count(r) AS returns, avg(r) AS mean_return, stddev_samp(r) AS stddev_return
FROM r WHERE r IS NOT NULL GROUP BY ALL HAVING count(r) >= 2
"""

ROLLING_WEEK_AVERAGE_SQL = """
SELECT tcgplayer_id, foiling, condition, snapshot_date, price,
       avg(CAST(price AS DOUBLE)) OVER w AS avg_7d, CAST(count(*) OVER w AS INTEGER) AS points
FROM price_history WHERE price IS NOT NULL
WINDOW w AS (PARTITION BY tcgplayer_id, foiling, condition ORDER BY snapshot_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

PRICE_INTERVALS_SQL = """
WITH s AS (
  SELECT *, CASE WHEN lag(snapshot_date) OVER w IS NULL
                   OR price IS DISTINCT FROM lag(price) OVER w THEN 1 ELSE 0 END AS st
  FROM price_history
  WINDOW w AS (PARTITION BY tcgplayer_id, foiling, condition ORDER BY snapshot_date)),
r AS (SELECT *, sum(st) OVER (PARTITION BY tcgplayer_id, foiling, condition ORDER BY snapshot_date
                              ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT tcgplayer_id, foiling, condition, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
       arg_min(price, snapshot_date) AS price, count(*) AS rows
FROM r GROUP BY tcgplayer_id, foiling, condition, run
"""

STALE_SERIES_SQL = """
WITH d AS (SELECT max(snapshot_date) AS d FROM price_history),
s AS (SELECT tcgplayer_id, foiling, condition, max(snapshot_date) AS latest_date FROM price_history GROUP BY ALL)
SELECT tcgplayer_id, foiling, condition, latest_date, CAST(d.d - latest_date AS INTEGER) AS days_behind
FROM s, d WHERE latest_date < d.d - 30
"""

PRICE_KEY_CHECK_SQL = """
SELECT tcgplayer_id, foiling, condition, snapshot_date, count(*) AS rows
FROM price_history GROUP BY ALL
HAVING count(*) > 1 OR tcgplayer_id IS NULL OR foiling IS NULL OR condition IS NULL OR snapshot_date IS NULL
"""

FINISH_PREMIUM_SQL = """
SELECT f.tcgplayer_id, f.condition, f.snapshot_date, f.foiling,
       CAST(f.price AS DOUBLE) / CAST(s.price AS DOUBLE) AS ratio
FROM price_history f JOIN price_history s
  ON f.tcgplayer_id = s.tcgplayer_id AND f.condition = s.condition AND f.snapshot_date = s.snapshot_date
WHERE s.foiling = 'S' AND s.price IS NOT NULL AND s.price <> 0
  AND f.foiling IN ('R', 'C') AND f.price IS NOT NULL
"""

PRICE_GAPS_SQL = """
WITH p AS (
  SELECT tcgplayer_id, foiling, condition, snapshot_date,
         lag(snapshot_date) OVER (PARTITION BY tcgplayer_id, foiling, condition ORDER BY snapshot_date) AS prev
  FROM price_history WHERE price IS NOT NULL)
SELECT tcgplayer_id, foiling, condition, CAST(prev + 1 AS DATE) AS gap_start, CAST(snapshot_date - 1 AS DATE) AS gap_end,
       CAST(snapshot_date - prev - 1 AS INTEGER) AS days
FROM p WHERE prev IS NOT NULL AND snapshot_date - prev - 1 >= 2
"""

CONDITION_SPREAD_SQL = """
SELECT o.tcgplayer_id, o.foiling, o.snapshot_date, o.condition,
       CAST(o.price AS DOUBLE) / CAST(n.price AS DOUBLE) AS ratio
FROM price_history o JOIN price_history n
  ON o.tcgplayer_id = n.tcgplayer_id AND o.foiling = n.foiling AND o.snapshot_date = n.snapshot_date
WHERE n.condition = 'Near Mint' AND n.price IS NOT NULL AND n.price <> 0
  AND o.condition <> 'Near Mint' AND o.price IS NOT NULL
"""
