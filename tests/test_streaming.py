"""Continuous reply load: the end state equals the batch load, and a restart from the
checkpoint neither loses nor doubles anything."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from pricelake.plans import replies, series
from pricelake.schemas import PRICE_HISTORY
from pricelake.session import work_dir
from pricelake.sources.tables import Tables
from pricelake.streaming import replies_stream
from pricelake.streaming.replies_stream import (
    REPLY_COLUMNS,
    REPLY_SCHEMA,
    ReplyLoadState,
    RunMonitorState,
    reply_stream,
    start_reply_load,
    start_run_monitor,
)


def _table(df):
    return sorted((tuple(str(x) for x in r) for r in df.collect()))


def _land(spark, replies_df, folder, parts):
    """Write the rows as ``parts`` files, later saved_at in later files."""
    ranked = replies_df.withColumn("_slot", F.ntile(parts).over(Window.orderBy("saved_at", "reply_id")))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_slot") == i).select(*REPLY_COLUMNS).coalesce(1).write.mode("append").parquet(folder)


def test_reply_stream_restart_equals_batch_load(spark, small):
    t = Tables(spark, small)
    root = work_dir(spark, "test-stream")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    micros = t.price_replies.select(F.unix_micros("saved_at").alias("m"))
    cut = F.timestamp_micros(F.lit(int(micros.approxQuantile("m", [0.5], 0.0)[0])))
    first_half = t.price_replies.filter(F.col("saved_at") <= cut)
    second_half = t.price_replies.filter(F.col("saved_at") > cut)

    _land(spark, first_half, landing, 2)
    state = ReplyLoadState(spark, f"{root}/state", t.price_history)
    q = start_reply_load(reply_stream(spark, landing, 1), state, checkpoint, available_now=True)
    q.awaitTermination()
    partial = replies.history_after_replies(t.price_history, first_half)
    assert _table(state.history.read()) == _table(partial)

    # Restart over the same checkpoint after more files have landed.
    _land(spark, second_half, landing, 2)
    state = ReplyLoadState(spark, f"{root}/state", t.price_history)
    q = start_reply_load(reply_stream(spark, landing, 1), state, checkpoint, available_now=True)
    q.awaitTermination()
    final = replies.load_price_replies(spark, small)
    assert _table(state.history.read()) == _table(final)
    moves = series.change_events(final).select(*state.moves.read().columns)
    assert _table(state.moves.read()) == _table(moves)
    bad = replies.reply_quarantine(spark, small)
    assert _table(state.invalid_points().select(*bad.columns)) == _table(bad)


def test_run_monitor_counts_copies_once(spark, small):
    t = Tables(spark, small)
    root = work_dir(spark, "test-monitor")
    doubled = t.price_replies.unionByName(t.price_replies.limit(3))
    _land(spark, doubled, f"{root}/landing", 3)
    state = RunMonitorState(spark, f"{root}/state")
    q = start_run_monitor(reply_stream(spark, f"{root}/landing", 1), state, f"{root}/checkpoint", available_now=True)
    q.awaitTermination()
    want = replies.reply_runs_summary(spark, small)
    assert _table(state.summary.read().select(*want.columns)) == _table(want)


def test_reply_stream_in_shuffled_order_equals_batch(spark, small):
    t = Tables(spark, small)
    root = work_dir(spark, "test-stream-shuffled")
    landing = f"{root}/landing"
    # Arbitrary arrival order: calls of a run can land after later calls, and a
    # failed call after the calls it cuts.
    slotted = t.price_replies.withColumn("_slot", F.pmod(F.xxhash64("reply_id"), F.lit(6)))
    for i in range(6):
        slotted.filter(F.col("_slot") == i).select(*REPLY_COLUMNS).coalesce(1).write.mode("append").parquet(landing)
    state = ReplyLoadState(spark, f"{root}/state", t.price_history)
    q = start_reply_load(reply_stream(spark, landing, 1), state, f"{root}/checkpoint", available_now=True)
    q.awaitTermination()
    final = replies.load_price_replies(spark, small)
    assert _table(state.history.read()) == _table(final)
    moves = series.change_events(final).select(*state.moves.read().columns)
    assert _table(state.moves.read()) == _table(moves)


def _points(day_prices):
    history = ",".join(f'{{"t": {day * 86400}, "p": {price}}}' for day, price in day_prices)
    variant = f'{{"printing": "Normal", "condition": "Near Mint", "priceHistory": [{history}]}}'
    return f'{{"data": [{{"tcgplayerId": "7", "variants": [{variant}]}}]}}'


def test_failed_call_that_lands_late_takes_back_months_and_moves(spark, monkeypatch):
    """Made-up calls: the second one's month is emptied again by a failure before it."""
    parsed = []

    def parse(calls, carry):
        parsed.append(sorted(r["batch_no"] for r in calls.collect()))
        return replies.flatten_points(calls, carry)

    monkeypatch.setattr(replies_stream, "flatten_points", parse)
    at = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    jan, feb, mar = (dt.date(2025, m, 5) for m in (1, 2, 3))
    day = {d: (d - dt.date(1970, 1, 1)).days for d in (jan, feb, mar)}

    def call(number, status, body):
        return (number, 1, at, number, at, at, status, "[]", body)

    root = work_dir(spark, "test-late-failure")
    stored = spark.createDataFrame([(7.0, "S", "Near Mint", mar, Decimal("9.00"))], PRICE_HISTORY.schema)
    state = ReplyLoadState(spark, root, stored)
    state.create()
    batches = [
        [call(1, 200, _points([(day[jan], 1)])), call(3, 200, _points([(day[feb], 4), (day[mar], 4)]))],
        [call(2, 500, None)],
    ]
    found = []
    for epoch, rows in enumerate(batches):
        for _ in range(2):  # a retried epoch changes nothing
            state.apply(spark.createDataFrame(rows, REPLY_SCHEMA), epoch)
        prices = {r["snapshot_date"]: float(r["price"]) for r in state.history.read().collect()}
        moves = {(r["prev_date"], r["snapshot_date"]) for r in state.moves.read().collect()}
        found.append((prices, moves))
    assert found[0] == ({jan: 1, feb: 4, mar: 4}, {(jan, feb)})
    assert found[1] == ({jan: 1, mar: 9}, {(jan, mar)})
    assert parsed == [[1, 3], [1, 3], [2], [2]]  # no body is parsed again for a later batch


def test_history_is_scanned_once_for_edges_and_moves(spark, monkeypatch):
    """Made-up prices: months that begin and end without a price, a single price, a stored row twice."""
    plans = []

    def noted(step):
        def run(rows, *args):
            plans.append(rows._jdf.queryExecution().toString())
            return step(rows, *args)

        return run

    for name in ("month_edges", "moves_from_pairs"):
        monkeypatch.setattr(replies_stream, name, noted(getattr(replies_stream, name)))
    days = {(1, 1): None, (1, 5): 1, (1, 9): 2, (1, 20): None, (2, 3): None, (3, 2): 2, (4, 1): 0, (4, 2): 5, (4, 3): 5, (4, 30): None, (5, 6): 6}
    rows = [(i, "S", None, dt.date(2025, m, d), None if p is None else Decimal(p)) for (m, d), p in days.items() for i in (1.0, None)]
    stored = spark.createDataFrame([*rows, rows[2]], PRICE_HISTORY.schema)
    state = ReplyLoadState(spark, work_dir(spark, "test-one-scan"), stored)
    state.create()
    assert _table(state.history.read()) == _table(stored)
    moves = series.change_events(stored).select(*state.moves.read().columns)
    assert _table(state.moves.read()) == _table(moves) and moves.count() == 6
    edges, inside, _ = plans
    assert "InMemoryRelation" in edges and "InMemoryRelation" in inside

    # A key stored with two prices, on the first and on the last day of a month.
    twice = [(1.0, "S", None, dt.date(2025, 1, d), Decimal(p)) for d, p in ((1, 5), (1, 3), (2, 4), (3, 2), (3, 9))]
    state = ReplyLoadState(spark, work_dir(spark, "test-two-prices"), spark.createDataFrame(twice, PRICE_HISTORY.schema))
    state.create()
    edge = state.edges.read().first()
    assert (edge.first_price, edge.last_price) == (3, 2)
