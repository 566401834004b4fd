"""Worklist, NOT IN semantics, request batches and the price-service fetch."""

import json

import pytest
from pyspark.sql import functions as F

from pricelake.operators.batching import global_index
from pricelake.plans import worklist
from pricelake.schemas import CARD_PRINTING, PRICE_HISTORY
from pricelake.sources.price_service import fetch_batches

# Made-up printings: best finish already priced, ties, a hidden sibling, a finish
# without a label, NULL groups, ids and finishes.
PRINTINGS = [
    ("p1", "c1", "K1", "SEA", "M", "S", 101.0),
    ("p2", "c1", "K1", "SEA", "M", "R", 101.0),
    ("p3", "c2", "K2", "SUP", "L", "R", 102.0),
    ("p4", "c2", "K2", "SUP", "L", "R", 103.0),
    ("p5", "c2", "K2", "SUP", "L", "R", 103.0),
    ("p6", "c3", "K3", "PEN", "C", "S", 104.0),
    ("p7", "c3", "K3", "PEN", "M", "C", 104.0),
    ("p8", "c3", "K4", "MPG", "F", "G", 105.0),
    ("p9", "c3", None, "SEA", "M", "S", 106.0),
    ("p10", "c3", "K5", "SEA", "M", "S", None),
    ("p11", "c3", "K6", "SEA", "M", "C", None),
    ("p12", "c3", "K7", "AAA", "M", "S", 107.0),
    ("p13", "c1", "K8", "AAA", "C", "S", 101.0),
    ("p14", None, "K9", "AAA", "C", "S", 108.0),
    ("p15", "c3", "K10", "SEA", "M", None, 109.0),
]
HISTORY = [
    (101.0, "S", "Near Mint", "2024-01-01", "1.50"),
    (101.0, "S", "Near Mint", "2024-01-02", None),
    (108.0, "S", "Near Mint", "2024-01-01", "3.00"),
    (999.0, "R", "Near Mint", "2024-01-01", "9.99"),
]


def _printings(spark):
    rows = [
        {**{c: None for c in CARD_PRINTING.columns}, **dict(zip(
            ["unique_id", "card_unique_id", "card_id", "set_id", "rarity", "foiling", "tcgplayer_id"], r)),
         "expansion_slot": False}
        for r in PRINTINGS
    ]
    return spark.createDataFrame([tuple(r[c] for c in CARD_PRINTING.columns) for r in rows], CARD_PRINTING.schema)


def _history(spark, rows=HISTORY):
    df = spark.createDataFrame(rows, "tcgplayer_id double, foiling string, condition string, d string, p string")
    return df.select(
        "tcgplayer_id", "foiling", "condition",
        F.col("d").cast("date").alias("snapshot_date"), F.col("p").cast("decimal(10,2)").alias("price"),
    ).select(*PRICE_HISTORY.columns)


def _pairs(df):
    return sorted(((r.tcgplayer_id, r.foiling) for r in df.collect()), key=key)


def key(x):
    return (x[0] is None, x[0] or 0, x[1] is None, x[1] or "")


def test_worklist_fixture(spark):
    got = sorted(_pairs(worklist.worklist(_printings(spark), _history(spark))), key=key)
    assert got == sorted([(102.0, "R"), (103.0, "R"), (105.0, "G"), (109.0, None), (None, "C")], key=key)


def test_worklist_with_empty_history(spark):
    empty = _history(spark).filter(F.lit(False))
    got = sorted(_pairs(worklist.worklist(_printings(spark), empty)), key=key)
    assert got == sorted(
        [(102.0, "R"), (103.0, "R"), (105.0, "G"), (109.0, None), (None, "C"), (101.0, "S"), (None, "S")], key=key
    )


def test_exclusion_reasons_fixture(spark):
    got = {r.unique_id: r.reason for r in worklist.exclusion_reasons(_printings(spark), _history(spark)).collect()}
    assert got["p1"] == "priced"
    assert got["p2"] == "not_best_finish"
    assert got["p7"] == "not_best_finish"
    assert got["p9"] == "null_card_id"
    assert got["p3"] == got["p4"] == got["p8"] == got["p11"] == "listed"
    assert got["p10"] == "priced"
    assert "p6" not in got and "p12" not in got


def plain_worklist(printings, priced):
    """Pairs to request; a pair stays out if a priced pair equals it in every part that both know."""
    finish = {"S": 0, "R": 1, "C": 2, "G": 3}
    best = {}
    for p in printings:
        rank = finish.get(p.foiling, 4)
        best[p.card_id] = min(rank, best.get(p.card_id, rank))
    wanted = {
        (p.tcgplayer_id, p.foiling)
        for p in printings
        if p.card_id is not None
        and finish.get(p.foiling, 4) == best[p.card_id]
        and p.rarity in ("M", "L", "F")
        and p.set_id in ("SEA", "SUP", "PEN", "MPG")
    }

    def may_equal(pair, other):
        return all(x is None or y is None or x == y for x, y in zip(pair, other, strict=True))

    return {pair for pair in wanted if not any(may_equal(pair, other) for other in priced)}


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_worklist_equals_a_plain_one(spark, request, which):
    base = request.getfixturevalue(which)
    printings = spark.read.parquet(f"{base}/card_printing.parquet").collect()
    priced = spark.read.parquet(f"{base}/price_history.parquet").select("tcgplayer_id", "foiling").distinct().collect()
    want = plain_worklist(printings, priced)
    assert sorted(_pairs(worklist.price_worklist(spark, base)), key=key) == sorted(want, key=key)
    # Without the priced pairs that hold a null, which rule out most others.
    history = spark.read.parquet(f"{base}/price_history.parquet").dropna(subset=["tcgplayer_id", "foiling"])
    got = _pairs(worklist.worklist(spark.read.parquet(f"{base}/card_printing.parquet"), history))
    assert sorted(got, key=key) == sorted(plain_worklist(printings, [x for x in priced if None not in x]), key=key)


def test_global_index_is_dense_and_ordered(spark):
    df = spark.range(0, 2000).select((F.col("id") % 97 * 1.0).alias("a"), F.col("id").alias("b"))
    rows = global_index(df, [F.col("a"), F.col("b")]).collect()
    ordered = sorted(rows, key=lambda r: (r.a, r.b))
    assert [r["index"] for r in ordered] == list(range(2000))


def test_request_batches_sizes_and_bodies(spark):
    items = spark.createDataFrame(
        [(5.0, "S"), (1.0, "G"), (3.0, None), (2.0, "R"), (4.0, "C"), (None, "S")], "tcgplayer_id double, foiling string"
    )
    got = worklist.request_batches(items, 2).orderBy("batch_no").collect()
    assert [r.items for r in got] == [2, 2, 1]
    bodies = [json.loads(r.request) for r in got]
    assert bodies[0] == [
        {"tcgplayerId": "1", "condition": "Near Mint", "priceHistoryDuration": "1y"},
        {"tcgplayerId": "2", "condition": "Near Mint", "priceHistoryDuration": "1y", "printing": "Rainbow Foil"},
    ]
    assert bodies[2][0]["printing"] == "Normal"
    empty = worklist.request_batches(items.filter(F.lit(False)), 2)
    assert empty.count() == 0


def test_fetch_stops_at_first_failure_and_retries_rate_limits(spark):
    batches = spark.createDataFrame([(i, f"[{i}]") for i in range(4)], "batch_no bigint, request string")
    statuses = {"[0]": [200], "[1]": [429, 200], "[2]": [500], "[3]": [200]}

    class Scripted:
        # Made-up service answers, one list of statuses per request body.
        def __init__(self):
            self.calls = {}

        def __call__(self, body):
            n = self.calls.get(body, 0)
            self.calls[body] = n + 1
            return statuses[body][min(n, len(statuses[body]) - 1)], "{}"

    rows = fetch_batches(batches, Scripted(), concurrency=1, sleep=lambda s: None).orderBy("batch_no").collect()
    assert [(r.batch_no, r.status, r.attempts) for r in rows] == [(0, 200, 1), (1, 200, 2), (2, 500, 1)]

    always_limited = spark.createDataFrame([(0, "[x]")], "batch_no bigint, request string")
    rows = fetch_batches(always_limited, lambda b: (429, None), retries=2, sleep=lambda s: None).collect()
    assert [(r.status, r.attempts) for r in rows] == [(429, 3)]


def test_worklist_delta_between_empty_and_stored_history(spark):
    empty = _history(spark).filter(F.lit(False))
    got = sorted(
        ((r.tcgplayer_id, r.foiling, r.change) for r in worklist.worklist_delta(_printings(spark), empty, _history(spark)).collect()),
        key=lambda x: key(x) + (x[2],),
    )
    assert got == [(101.0, "S", "removed"), (None, "S", "removed")]
