"""Calls to the remote price service, distributed over executors.

Request batches are range-partitioned by ``batch_no`` into ``concurrency``
partitions, so at most that many calls are in flight and each partition walks a
contiguous, ascending run of batches. A partition stops calling at its own first
failure; batches fetched by later partitions are cut afterwards by the successful
prefix rule, which restores "stop at the first failed call" exactly. Status 429
is retried with exponential backoff. The API key is read from the environment on
the executor, never carried in a column.
"""

from __future__ import annotations

import datetime as _dt
import os
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Transport = Callable[[str], tuple[int, str | None]]

FETCH_SCHEMA = (
    "batch_no bigint, fetched_at timestamp, status int, request string, body string, attempts int"
)
RATE_LIMITED = 429


class HttpTransport:
    """POST one JSON request body; returns (status, body text)."""

    def __init__(
        self,
        url: str,
        key_env: str = "PRICE_SERVICE_API_KEY",
        key_header: str = "x-api-key",
        timeout_seconds: float = 60.0,
    ):
        self.url = url
        self.key_env = key_env
        self.key_header = key_header
        self.timeout_seconds = timeout_seconds

    def __call__(self, body: str) -> tuple[int, str | None]:
        import urllib.error
        import urllib.request

        request = urllib.request.Request(
            self.url,
            data=body.encode("utf-8"),
            method="POST",
            headers={"Content-Type": "application/json", self.key_header: os.environ.get(self.key_env, "")},
        )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_seconds) as reply:
                return reply.status, reply.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except OSError as err:
            return 599, str(err)


def call_with_retry(
    transport: Transport,
    body: str,
    retries: int,
    backoff_seconds: float,
    sleep: Callable[[float], None] = time.sleep,
) -> tuple[int, str | None, int]:
    attempt = 0
    while True:
        attempt += 1
        status, text = transport(body)
        if status != RATE_LIMITED or attempt > retries:
            return status, text, attempt
        sleep(backoff_seconds * (2 ** (attempt - 1)))


def fetch_batches(
    batches: DataFrame,
    transport: Transport,
    concurrency: int = 4,
    retries: int = 2,
    backoff_seconds: float = 1.0,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Call the service once per batch (``batch_no``, ``request``); one row per call made."""

    def call_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stopped = False
        for frame in frames:
            rows = []
            for batch_no, request in zip(frame["batch_no"], frame["request"]):
                if stopped:
                    break
                status, text, attempts = call_with_retry(transport, request, retries, backoff_seconds, sleep)
                rows.append(
                    (int(batch_no), _dt.datetime.now(_dt.timezone.utc), status, request, text, attempts)
                )
                stopped = status != 200
            yield pd.DataFrame(
                rows, columns=["batch_no", "fetched_at", "status", "request", "body", "attempts"]
            )

    return (
        batches.select("batch_no", "request")
        .repartitionByRange(concurrency, "batch_no")
        .sortWithinPartitions("batch_no")
        .mapInPandas(call_partition, FETCH_SCHEMA)
    )


def as_saved_replies(
    fetched: DataFrame, run_id: int, run_started_at: _dt.datetime, last_reply_id: int = 0
) -> DataFrame:
    """Fetched calls in the saved-reply layout; their ids follow ``last_reply_id``."""
    started = F.timestamp_seconds(F.lit(run_started_at.timestamp()))
    return fetched.select(
        (F.lit(last_reply_id + 1).cast("bigint") + F.col("batch_no")).alias("reply_id"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        started.alias("run_started_at"),
        "batch_no",
        "fetched_at",
        F.current_timestamp().alias("saved_at"),
        "status",
        "request",
        "body",
    )
