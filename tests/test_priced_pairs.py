"""The index of priced pairs: exact answers, few months read, safe updates."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pricelake.operators.merge import upsert
from pricelake.plans import worklist
from pricelake.plans.replies import history_after_replies
from pricelake.schemas import PRICE_HISTORY
from pricelake.session import work_dir
from pricelake.sources.price_store import MonthPartitionedTable
from pricelake.sources.priced_pairs import BITS, PricedPairs, unpriced

# Made-up prices over three months.
PRICES = [(1.0, "S", "2024-01-05"), (1.0, "S", "2024-02-05"), (2.0, "R", "2024-01-07"), (3.0, "C", "2024-03-01")]
ASKED = [(1.0, "S"), (1.0, "R"), (2.0, "R"), (4.0, "G"), (4.0, "S"), (4.0, None), (2.0, None), (None, "G"), (None, "R"), (None, None), (4.0, "G")]


def prices(spark, rows):
    df = spark.createDataFrame(rows, "tcgplayer_id double, foiling string, day string")
    row = {"condition": F.lit("Near Mint"), "snapshot_date": F.col("day").cast("date"), "price": F.lit(1).cast("decimal(10,2)")}
    return df.withColumns(row).select(*PRICE_HISTORY.columns)


def stored(spark, rows, bits=BITS):
    root = work_dir(spark, "index-test")
    history = MonthPartitionedTable(spark, f"{root}/history")
    history.create(prices(spark, rows))
    return history, PricedPairs(spark, f"{root}/index", bits)


def pairs(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def plain_unpriced(asked, priced):
    def may_equal(pair, row):
        return all(x is None or x == y for x, y in zip(pair, row))

    return sorted({p for p in asked if not any(may_equal(p, row) for row in priced)}, key=str)


@pytest.mark.parametrize("bits", [BITS, 3])  # with 3 bits nearly all pairs share theirs
def test_equals_not_in(spark, bits):
    asked = spark.createDataFrame(ASKED, "tcgplayer_id double, foiling string")
    history, index = stored(spark, PRICES, bits)
    assert pairs(unpriced(asked, index, history)) == plain_unpriced(ASKED, [])  # nothing added yet
    assert index.add(history.read()) == ["2024-01", "2024-02", "2024-03"]
    assert pairs(unpriced(asked, index, history)) == plain_unpriced(ASKED, PRICES)
    assert unpriced(asked.limit(0), index, history).isEmpty()


def test_only_new_pairs_rewrite_a_month(spark):
    history, index = stored(spark, PRICES)
    index.add(history.read())
    assert index.add(prices(spark, [(1.0, "S", "2024-01-30"), (5.0, "S", "2024-02-01")])) == ["2024-02"]
    assert index.add(history.read().limit(0)) == []
    # The new pair's price was never written, as after a stop: it is still to be requested.
    asked = spark.createDataFrame([(5.0, "S")], "tcgplayer_id double, foiling string")
    assert [r.months for r in index.possible_months(asked).collect()] == [["2024-02"]]
    assert pairs(unpriced(asked, index, history)) == [(5.0, "S")]


def test_other_months_are_not_read(spark):
    history, index = stored(spark, PRICES)
    index.add(history.read())
    for file in Path(history.path.removeprefix("file:")).glob("snapshot_month=2024-0[13]/*.parquet"):
        file.write_text("cannot be read")
    asked = spark.createDataFrame([(1.0, "S"), (9.0, "S")], "tcgplayer_id double, foiling string")
    assert pairs(unpriced(asked, index, history)) == [(9.0, "S")]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_worklist_after_load(spark, request, which):
    base = request.getfixturevalue(which)
    table = lambda name: spark.read.parquet(f"{base}/{name}.parquet")
    after = history_after_replies(table("price_history"), table("price_replies"))
    want = worklist.worklist(table("card_printing"), after)
    assert pairs(worklist.worklist_after_load(spark, base)) == pairs(want)


def test_stored_rows_and_bitmaps_are_not_broadcast(spark):
    history, index = stored(spark, PRICES)
    index.add(history.read())
    asked = spark.createDataFrame(ASKED, "tcgplayer_id double, foiling string")
    for df in (index.possible_months(asked), upsert(history.read(), history.read(), PRICE_HISTORY.key)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
