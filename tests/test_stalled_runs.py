"""Alerts for stalled runs: each once, by its first silence, however its calls land."""

import datetime as dt
import json

from pricelake.session import work_dir
from pricelake.streaming.replies_stream import REPLY_SCHEMA, reply_stream
from pricelake.streaming.stalled_runs import start_stall_alerts

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def call(run, batch, minute, items=10, status=200):
    at = START + dt.timedelta(minutes=minute)
    return (run * 1000 + batch, run, START, batch, at, at, status, json.dumps([{}] * items), None)


def test_a_stalled_run_is_reported_once(spark):
    # Made-up calls: (run, batch, minute saved, items).
    landings = [
        [call(1, 0, 0), call(1, 2, 9), call(2, 0, 1), call(2, 1, 2, items=4), call(3, 0, 3), call(3, 1, 4, status=503)],
        [call(1, 1, 5), call(4, 0, 30), call(5, 0, 40)],  # batch 1 of run 1 lands late
        [call(1, 3, 200), call(5, 1, 50), call(5, 2, 60, items=1)],  # run 1 goes on, and stops again
        [call(6, 0, 600)],  # still open: nothing later tells that it stopped
    ]
    root = work_dir(spark, "test-stalls")
    for rows in landings:
        spark.createDataFrame(rows, REPLY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        for _ in range(2):  # a restart without new calls reports nothing again
            stream = reply_stream(spark, f"{root}/landing")
            start_stall_alerts(stream, f"{root}/alerts", f"{root}/checkpoint", available_now=True).awaitTermination()
    alerts = spark.read.parquet(f"{root}/alerts").orderBy("run_id").collect()
    minutes = [(r.overdue_at.replace(tzinfo=dt.timezone.utc) - START).total_seconds() / 60 for r in alerts]
    assert [(r.run_id, r.last_batch_no, r.reason) for r in alerts] == [
        (1, 2, "no further call"),
        (3, 1, "failed call"),
        (4, 0, "no further call"),
    ]
    assert minutes == [24, 19, 45]
