"""As-of join: for each event, the latest fact known before its day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, facts: DataFrame, keys: Sequence[str], day: str, value: str) -> DataFrame:
    """``events`` with ``known_<day>`` and ``known_<value>`` of the last fact before their ``day``.

    Both tables have ``keys`` and ``day``; facts without a value don't count. Events and
    facts are merged in the order of their days. Equal events take part once, so a key has
    at most one event and one fact a calendar day there, however often it is asked for; the
    answers are joined back by key and day. Events with a null key or day find nothing.
    """
    on = [*keys, day]
    asked = events.select(*on).dropna().distinct().withColumn("_fact", F.lit(None))
    known = facts.filter(F.col(value).isNotNull()).select(*on, F.struct(day, value).alias("_fact"))
    # An event comes before the facts of its own day, which it must not see.
    merged = Window.partitionBy(*keys).orderBy(day, F.col("_fact").isNotNull())
    answers = (
        asked.unionByName(known)
        .withColumn("_known", F.last("_fact", ignorenulls=True).over(merged))
        .filter(F.col("_fact").isNull() & F.col("_known").isNotNull())
        .select(*on, F.col(f"_known.{day}").alias(f"known_{day}"), F.col(f"_known.{value}").alias(f"known_{value}"))
    )
    return events.join(answers, on, "left")
