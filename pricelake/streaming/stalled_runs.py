"""Alerts for ingest runs that stopped making calls before their end.

The calls of a run form a session that ends when none is saved for a while. Spark closes a
session once the watermark, which later calls of any run move on, has passed its end. A
closed session is an alert, unless its last call asked for fewer items than others before
it, as the last call of a complete run does. (If the items of a complete run happen to fill
its last batch, nothing tells it from a stopped one, and it is reported.)

Calls that land out of order still join their session if the watermark hasn't passed them.
A run is reported once, by its first session, even if it goes on later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.operators.keyed import first_per_key
from pricelake.plans.replies import OK
from pricelake.sources.price_store import append_new

ALERT_COLUMNS = ["run_id", "last_batch_no", "last_saved_at", "overdue_at", "reason"]


def ended_sessions(replies: DataFrame, patience: str, lateness: str) -> DataFrame:
    """Sessions without their run's short last call, as alerts."""
    calls = replies.select(
        "run_id", "batch_no", "saved_at", "status", F.coalesce(F.json_array_length("request"), F.lit(0)).alias("items")
    )
    sessions = (
        calls.withWatermark("saved_at", lateness)
        .groupBy(F.session_window("saved_at", patience).alias("session"), "run_id")
        .agg(
            F.max("items").alias("most"),
            F.max(F.struct("batch_no", "items")).alias("last"),
            F.max("saved_at").alias("last_saved_at"),
            F.count(F.when(F.col("status") != OK, 1)).alias("failed"),
        )
    )
    return sessions.filter((F.col("failed") > 0) | (F.col("last.items") == F.col("most"))).select(
        "run_id",
        F.col("last.batch_no").alias("last_batch_no"),
        "last_saved_at",
        F.col("session.end").alias("overdue_at"),
        F.when(F.col("failed") > 0, "failed call").otherwise("no further call").alias("reason"),
    )


def start_stall_alerts(
    replies: DataFrame,
    alerts: str,
    checkpoint: str,
    patience: str = "15 minutes",
    lateness: str = "1 hour",
    available_now: bool = False,
) -> StreamingQuery:
    """Append an alert to the table at ``alerts`` for every run of the stream that stalls."""

    def report(sessions: DataFrame, epoch: int) -> None:
        # Runs reported before are left out, also when Spark repeats a micro-batch.
        append_new(first_per_key(sessions, ["run_id"], ["overdue_at"]).select(*ALERT_COLUMNS), alerts, ["run_id"])

    writer = ended_sessions(replies, patience, lateness).writeStream.foreachBatch(report)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
