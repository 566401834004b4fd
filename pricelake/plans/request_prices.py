"""What was already known about a product when its price was requested."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.finishes import FINISH_LABELS, label_finish
from pricelake.functions.text import number
from pricelake.functions.values import epoch_to_date
from pricelake.operators.asof import latest_before
from pricelake.plans.replies import REQUEST_SCHEMA, distinct_calls
from pricelake.schemas import SERIES_KEY
from pricelake.sources.tables import Tables


def requested_series(replies: DataFrame) -> DataFrame:
    """One row per requested item and finish it asks for, with the UTC day of the call.

    An item without a printing asks for every finish that has a label; an item with an
    unknown label asks for none.
    """
    items = distinct_calls(replies, ["fetched_at", "request"]).select(
        "reply_id",
        epoch_to_date(F.unix_seconds("fetched_at")).alias("snapshot_date"),
        F.posexplode(F.from_json("request", REQUEST_SCHEMA)).alias("item_pos", "_item"),
    )
    printing = F.col("_item.printing")
    finishes = F.when(printing.isNull(), F.array(*map(F.lit, FINISH_LABELS))).otherwise(
        F.array_compact(F.array(label_finish(printing)))
    )
    return items.select(
        "reply_id",
        "item_pos",
        F.explode(finishes).alias("foiling"),
        number(F.col("_item.tcgplayerId")).alias("tcgplayer_id"),
        F.col("_item.condition").alias("condition"),
        "snapshot_date",
    )


def known_at_request(replies: DataFrame, prices: DataFrame) -> DataFrame:
    """For every requested item and finish, the last price stored for a day before the call."""
    found = latest_before(requested_series(replies), prices, SERIES_KEY, "snapshot_date", "price")
    return found.select(
        "reply_id",
        "item_pos",
        "foiling",
        "tcgplayer_id",
        F.col("known_snapshot_date").alias("known_date"),
        "known_price",
        F.datediff("snapshot_date", "known_snapshot_date").alias("days_old"),
    )


def known_prices_at_request(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls spent on prices that were known: the last stored price before each request."""
    t = Tables(spark, base_dir)
    return known_at_request(t.price_replies, t.price_history)
