"""Backfill of prices for the worklist: batches → service calls → saved replies →
successful prefix → flattened points → upsert into the month-partitioned history.

Service calls are side effects inside a lazy plan, so the replies are written once
to the reply log and everything after that reads the saved copy: a task retry or a
second action never calls the service again, and a failed load can be resumed from
the saved replies without new calls.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.keyed import last_per_key
from pricelake.plans.replies import OK, POINT_ORDER, load_replies_into, prefix_points
from pricelake.plans.worklist import null_id_items, request_batches, worklist
from pricelake.schemas import PRICE_KEY
from pricelake.sources.price_service import Transport, as_saved_replies, fetch_batches
from pricelake.sources.price_store import MonthPartitionedTable, append_new, path_exists


@dataclass
class IngestResult:
    run_id: int
    calls: int
    months: list[str]
    null_id_items: int


def fetch_replies(
    spark: SparkSession,
    printings: DataFrame,
    prices: DataFrame,
    transport: Transport,
    reply_log: str,
    batch_size: int = 10,
    concurrency: int = 4,
    run_id: int | None = None,
    items: DataFrame | None = None,
) -> DataFrame:
    """Call the service for the current worklist (or the given ``items``) and append
    every reply to ``reply_log``; returns the saved replies of this run (read back
    from storage)."""
    started = _dt.datetime.now(_dt.timezone.utc)
    run = run_id if run_id is not None else int(started.timestamp() * 1000)
    todo = items if items is not None else worklist(printings, prices)
    batches = request_batches(todo, batch_size)
    return save_calls(fetch_batches(batches, transport, concurrency), run, started, reply_log)


def save_calls(fetched: DataFrame, run: int, started: _dt.datetime, reply_log: str) -> DataFrame:
    """Append the calls of one run to ``reply_log``; returns them as read back from there."""
    spark = fetched.sparkSession
    schema = as_saved_replies(fetched, run, started).schema
    log = spark.read.schema(schema)  # a log without rows has no schema of its own
    last = log.parquet(reply_log).agg(F.max("reply_id")).first()[0] if path_exists(spark, reply_log) else None
    replies = as_saved_replies(fetched, run, started, -1 if last is None else last)
    replies.write.mode("append").partitionBy("run_id").parquet(reply_log)
    return log.parquet(reply_log).filter(F.col("run_id") == run)


def ingest_prices(
    spark: SparkSession,
    printings: DataFrame,
    history: MonthPartitionedTable,
    transport: Transport,
    reply_log: str,
    batch_size: int = 10,
    concurrency: int = 4,
    mode: str = "fail",
    null_id_report: str | None = None,
    quarantine: str | None = None,
) -> IngestResult:
    """Backfill one year of Near Mint prices for the worklist into ``history``.

    Worklist rows with a NULL product id are reported (to ``null_id_report`` when
    given) before any call; they cannot be requested. Invalid points of the replies go to
    ``quarantine``.
    """
    # The worklist needs a pass over the whole price history; compute it once.
    items = worklist(printings, history.read()).checkpoint()
    null_ids = null_id_items(items)
    if null_id_report:
        append_new(null_ids, null_id_report, null_ids.columns)
    skipped = null_ids.count()
    run = int(_dt.datetime.now(_dt.timezone.utc).timestamp() * 1000)
    saved = fetch_replies(
        spark, printings, history.read(), transport, reply_log, batch_size, concurrency, run, items
    )
    months = load_replies_into(history, saved, mode, quarantine=quarantine)
    return IngestResult(run_id=run, calls=saved.count(), months=months, null_id_items=skipped)


def backfill(
    printings: DataFrame,
    history: MonthPartitionedTable,
    send: Callable[[DataFrame], DataFrame],
    reply_log: str,
    null_id_report: str,
    quarantine: str,
    batch_size: int = 10,
    max_runs: int | None = None,
) -> int:
    """Run after run, price what the worklist still holds, until a run has no failed call.

    ``send`` makes the calls of the given batches in order up to the first that fails, and
    returns them as ``fetch_batches`` does. Each run loads what it got before the next one
    works out its own worklist, so nothing is asked for twice. Returns the number of runs;
    with ``max_runs``, a service that never recovers raises an error after that many.
    """
    run = 0
    while max_runs is None or run < max_runs:
        run += 1
        started = _dt.datetime.now(_dt.timezone.utc)
        items = worklist(printings, history.read()).checkpoint()
        null_ids = null_id_items(items)
        append_new(null_ids, null_id_report, null_ids.columns)
        saved = save_calls(send(request_batches(items, batch_size)), run, started, reply_log)
        load_replies_into(history, saved, quarantine=quarantine)
        if saved.filter(F.col("status") != OK).isEmpty():
            return run
    raise RuntimeError(f"calls still fail after {max_runs} runs")


def written_prices(replies: DataFrame) -> DataFrame:
    """Every price key that the saved runs wrote, with its last price and the run that wrote it."""
    points = prefix_points(replies).filter("valid")
    points = points.select(*PRICE_KEY, "price", F.col("run_id").cast("int").alias("run_no"), *POINT_ORDER)
    return last_per_key(points, PRICE_KEY, POINT_ORDER).select(*PRICE_KEY, "price", "run_no")
