"""Price regimes: the periods in which a price series kept one level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.schemas import SERIES_KEY
from pricelake.sources.tables import Tables

EQUAL_COST = 1e-9


def segment_starts(values: np.ndarray, penalty: float) -> list[int]:
    """Where the segments of the cheapest segmentation of ``values`` start.

    A segment costs ``penalty`` plus the squared distances of its values to their mean.
    Of equally cheap segmentations the one with fewer segments wins, then the one whose
    first differing segment starts earlier.

    Works from the end: the best way to split the values from ``i`` on extends the best way
    from some later ``end`` on. An end that is no better than a cut at ``i`` even without
    its penalty can't win for any earlier start, so it is dropped.
    """
    n = len(values)
    centred = values - values.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred**2)])
    cost = np.zeros(n + 1)
    segments = np.zeros(n + 1, dtype=int)
    following = np.zeros(n + 1, dtype=int)
    ends = np.array([n])
    for i in range(n - 1, -1, -1):
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = spread + cost[ends] + penalty
        cost[i] = total.min()
        tied = ends[total <= cost[i] + EQUAL_COST]
        following[i] = tied[segments[tied] == segments[tied].min()].min()
        segments[i] = segments[following[i]] + 1
        ends = np.append(ends[total - penalty <= cost[i] + 2 * EQUAL_COST], i)
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i = int(following[i])
    return starts


def regimes(prices: DataFrame, penalty: float = 0.1) -> DataFrame:
    """The segments of every series' positive prices, split by their logarithms.

    A series has one price a day, so the array that holds it is bounded by the calendar.
    """

    @F.pandas_udf("array<int>")
    def starts(logs: pd.Series) -> pd.Series:
        return logs.map(lambda values: segment_starts(np.asarray(values, dtype=float), penalty))

    series = (
        prices.filter("price > 0")
        .groupBy(*SERIES_KEY)
        .agg(F.array_sort(F.collect_list(F.struct("snapshot_date", F.ln(F.col("price").cast("double")).alias("log")))).alias("_rows"))
        .withColumn("_starts", starts(F.col("_rows.log")))
    )
    segments = series.select(
        *SERIES_KEY, "_rows", "_starts", F.posexplode("_starts").alias("_k", "_from")
    ).withColumn("_to", F.coalesce(F.get("_starts", F.col("_k") + 1), F.size("_rows")))
    rows = F.slice("_rows", F.col("_from") + 1, F.col("_to") - F.col("_from"))
    total = F.aggregate("_segment", F.lit(0.0), lambda sum_, row: sum_ + row["log"])
    return segments.withColumn("_segment", rows).select(
        *SERIES_KEY,
        F.get("_segment", F.lit(0))["snapshot_date"].alias("start_date"),
        F.element_at("_segment", -1)["snapshot_date"].alias("end_date"),
        F.size("_segment").cast("bigint").alias("points"),
        F.exp(total / F.size("_segment")).alias("level"),
    )


def price_regimes(spark: SparkSession, base_dir: str, penalty: float = 0.1) -> DataFrame:
    """When each price series changed its level for good, daily noise left aside."""
    return regimes(Tables(spark, base_dir).price_history, penalty)
