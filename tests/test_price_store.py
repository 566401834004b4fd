"""Commits of the month-partitioned table that are stopped at any point."""

import datetime as dt
import shutil
from decimal import Decimal

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from pricelake.schemas import PRICE_HISTORY
from pricelake.session import work_dir
from pricelake.sources import price_store
from pricelake.sources.price_store import LoadInterrupted, MonthPartitionedTable


def prices(spark, months, price):
    rows = [(1.0, "S", "Near Mint", dt.date(2025, m, d), Decimal(price)) for m in months for d in (1, 2)]
    return spark.createDataFrame(rows, PRICE_HISTORY.schema)


def content(table):
    return sorted((r.snapshot_date.month, r.snapshot_date.day, int(r.price)) for r in table.read().collect())


@pytest.fixture
def table(spark):
    made = MonthPartitionedTable(spark, work_dir(spark, "test-journal"))
    made.create(prices(spark, range(1, 5), 1))
    return made


def expected(months, price):
    return [(m, d, price if m in months else 1) for m in range(1, 5) for d in (1, 2)]


@pytest.mark.parametrize("commits", [0, 1, 2])
def test_month_removed_by_a_stopped_commit_comes_back(spark, table, commits):
    with pytest.raises(LoadInterrupted):
        table.upsert(prices(spark, [1, 2, 3], 5), months_per_commit=1, stop_after_commits=commits)
    # What a writer leaves that is stopped after it removed the next month and before it moved the new one in.
    shutil.rmtree(f"{table.path.removeprefix('file:')}/snapshot_month=2025-0{commits + 1}")
    restarted = MonthPartitionedTable(spark, table.path)
    restarted.upsert(prices(spark, [3], 6))
    assert content(restarted) == sorted(expected([1, 2], 5)[:4] + [(3, 1, 6), (3, 2, 6), (4, 1, 1), (4, 2, 1)])
    assert restarted.recover() == 0


def test_stop_before_the_note_changes_nothing(spark, table, monkeypatch):
    def stopped(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(price_store, "write_text", stopped)
    with pytest.raises(KeyboardInterrupt):
        table.upsert(prices(spark, [1, 2], 5))
    assert table.recover() == 0 and content(table) == expected([], 1)


def test_replaced_whole(spark, table):
    """Months without new rows are emptied, also by a restart."""
    with pytest.raises(LoadInterrupted):
        table.replace_months(prices(spark, [2, 5], 7), months_per_commit=1, stop_after_commits=1)
    assert table.recover() == 1
    assert content(table) == [(2, 1, 7), (2, 2, 7), (5, 1, 7), (5, 2, 7)]


def test_months_are_written_without_sorting_rows_first(spark, monkeypatch):
    """Also more months than a task keeps files open for; the session's own setting comes back."""
    open_files, write = [], DataFrameWriter.parquet

    def noted(self, path, *args, **options):
        open_files.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return write(self, path, *args, **options)

    days = [dt.date(2023 + m // 12, m % 12 + 1, d) for d in (1, 2) for m in range(30)]
    rows = [(1.0, "S", None, day, None if i % 7 == 0 else Decimal(i)) for i, day in enumerate(days)]
    own = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    table = MonthPartitionedTable(spark, work_dir(spark, "test-many-months"))
    table.create(spark.createDataFrame(rows, PRICE_HISTORY.schema).coalesce(1))
    table.replace_months(table.read())
    assert len(open_files) == 3 and min(open_files) > 1
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == own
    assert len(table.months()) == 30
    assert sorted(map(str, table.read().collect())) == sorted(map(str, spark.createDataFrame(rows, PRICE_HISTORY.schema).collect()))
