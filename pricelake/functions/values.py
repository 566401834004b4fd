"""Typed conversions used by the price feed and the CSV exchange."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
PRICE_TYPE = "decimal(10,2)"


def id_to_text(c: Column) -> Column:
    """Product id as the service expects it: truncated to an integer, decimal digits."""
    return c.try_cast("bigint").cast("string")


def epoch_to_date(t: Column) -> Column:
    """UTC calendar day of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(t / F.lit(SECONDS_PER_DAY)).try_cast("int"))


def to_price(text: Column) -> Column:
    """Cents price from numeric text: rounded half away from zero to 2 decimals.

    NULL when the text is not a number or does not fit ``decimal(10,2)``.
    """
    exact = text.try_cast("decimal(38,18)")
    return F.round(exact, 2).try_cast(PRICE_TYPE)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")
