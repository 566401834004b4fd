"""Differences and repair of a price copy, known prices, regimes and file keys against plain Python."""

import json
import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricelake.plans import discovery, reconcile, regimes, request_prices
from pricelake.plans.exchange import load_price_export
from pricelake.sources.price_store import MonthPartitionedTable

KEY = ["tcgplayer_id", "foiling", "condition", "snapshot_date"]


def test_every_difference_of_the_copy_is_found(spark, odd):
    stored = {tuple(r[c] for c in KEY): r.price for r in spark.read.parquet(f"{odd}/price_history.parquet").collect()}
    copy = defaultdict(list)
    for r in load_price_export(spark, odd).filter("accepted").collect():
        copy[tuple(r[c] for c in KEY)].append(r.price)
    want = {}
    for key in stored.keys() | copy.keys():
        rows = copy[key]
        equal = sum(key in stored and p == stored[key] for p in rows)
        if len(rows) == 1 == equal:
            continue
        kind = "missing" if not rows else "extra" if key not in stored else "repeated" if equal == len(rows) else "changed"
        want[key] = (kind, stored.get(key), len(rows), equal)
    got = reconcile.reconcile_price_copy(spark, odd).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in got} == want and len(got) == len(want)
    assert {"missing", "extra", "changed"} <= {v[0] for v in want.values()}


def test_a_repaired_copy_has_no_differences(spark, small, tmp_path):
    prices = spark.read.parquet(f"{small}/price_history.parquet")
    copy = MonthPartitionedTable(spark, str(tmp_path / "copy"))
    month = prices.selectExpr("min(date_format(snapshot_date, 'yyyy-MM'))").first()[0]
    in_month = f"date_format(snapshot_date, 'yyyy-MM') = '{month}'"
    twice = prices.filter(in_month)
    copy.create(prices.unionByName(twice))
    stored = copy.with_part(prices)
    found = reconcile.compare(stored, copy.read_with_month())
    assert {(r.difference, r.copy_rows, r.equal_rows) for r in found.collect()} == {("repeated", 2, 2)}
    assert found.count() == twice.count()
    assert reconcile.repair(stored, copy) == [month]
    assert reconcile.compare(stored, copy.read_with_month()).isEmpty()
    assert copy.read().exceptAll(prices.select(*copy.read().columns)).isEmpty() and copy.read().count() == prices.count()


def test_known_prices_are_those_before_the_call(spark, odd):
    history = defaultdict(dict)
    for r in spark.read.parquet(f"{odd}/price_history.parquet").filter("price IS NOT NULL").collect():
        history[r.tcgplayer_id, r.foiling, r.condition][r.snapshot_date] = r.price
    labels = {"Normal": "S", "Rainbow Foil": "R", "Cold Foil": "C"}
    calls = pd.read_parquet(f"{odd}/price_replies.parquet").drop_duplicates("reply_id")
    want = Counter()
    for call in calls.itertuples():
        day = call.fetched_at.tz_convert("UTC").date() if call.fetched_at.tzinfo else call.fetched_at.date()
        for pos, item in enumerate(json.loads(call.request)):
            printing = item.get("printing")
            for finish in "SRC" if printing is None else labels.get(printing, ""):
                number = float(item["tcgplayerId"])
                days = history[number, finish, item["condition"]]
                last = max((d for d in days if d < day), default=None)
                known = (last, days[last], (day - last).days) if last else (None, None, None)
                want[call.reply_id, pos, finish, number, *known] += 1
    got = Counter(tuple(r) for r in request_prices.known_prices_at_request(spark, odd).collect())
    assert got == want and any(k[4] for k in got)


def plain_segments(values, penalty):
    """Cheapest of all segmentations, each one tried."""
    best = None
    for cuts in range(len(values)):
        for inner in combinations(range(1, len(values)), cuts):
            starts = [0, *inner]
            parts = [values[a:b] for a, b in zip(starts, [*inner, len(values)])]
            cost = sum(penalty + sum((v - np.mean(p)) ** 2 for v in p) for p in parts)
            if best is None or cost < best[0] - 1e-9:
                best = cost, starts
    return best[1]


@pytest.mark.parametrize("seed", range(12))
def test_segments_cost_least(seed):
    rng = np.random.default_rng(seed)
    values = np.log(rng.choice([1.0, 1.5, 2.0, 2.2], size=11))
    assert regimes.segment_starts(values, 0.1) == plain_segments(values, 0.1)


def test_ties_go_to_the_earlier_start():
    # One high value between two low ones costs the same with the middle value on either side.
    values = np.array([0.0, 1.0, 2.0])
    assert regimes.segment_starts(values, 0.5) == [0, 1]


def test_regimes_hold_every_positive_price_once(spark, small):
    rows = regimes.price_regimes(spark, small).collect()
    series = defaultdict(list)
    for r in spark.read.parquet(f"{small}/price_history.parquet").filter("price > 0").orderBy("snapshot_date").collect():
        series[r.tcgplayer_id, r.foiling, r.condition].append((r.snapshot_date, math.log(r.price)))
    assert sum(r.points for r in rows) == sum(map(len, series.values()))
    for r in rows:
        logs = [v for d, v in series[tuple(r[:3])] if r.start_date <= d <= r.end_date]
        assert len(logs) == r.points and math.isclose(r.level, math.exp(sum(logs) / len(logs)))


def plain_keys(rows, columns):
    agreed = {frozenset(c for c in columns if a[c] == b[c]) for a, b in combinations(rows, 2)}
    agreed = [a for a in agreed if not any(a < b for b in agreed)]
    keys = []
    for size in range(len(columns) + 1):
        for names in map(frozenset, combinations(columns, size)):
            if not any(k <= names for k in keys) and not any(names <= a for a in agreed):
                keys.append(names)
    return {tuple(sorted(k)) for k in keys}


def test_file_keys_and_references(spark, small):
    tokens = set("|NA|N/A|n/a|NULL|null|None|NaN|nan|-NaN|-nan|<NA>|#NA|#N/A|#N/A N/A|1.#IND|-1.#IND|1.#QNAN|-1.#QNAN".split("|"))
    found = discovery.discover_file_keys(spark, small).collect()
    values = {}
    for name in ("card_file_rows", "printing_file_rows"):
        table = spark.read.parquet(f"{small}/{name}.parquet")
        rows = table.collect()
        keys = [tuple(r.columns) for r in found if r.kind == "key" and r.table_name == name]
        assert set(keys) == plain_keys(rows, table.columns) and len(set(keys)) == len(keys)
        for c in set(table.columns) - {"file_name", "line_no"}:
            values[name, c] = {r[c] for r in rows} - tokens - {None}
    want = {(a, b) for a in values for b in values if a != b and values[a] and values[a] <= values[b]}
    got = [((r.table_name, r.columns[0]), (r.target_table, r.target_column)) for r in found if r.kind == "reference"]
    assert set(got) == want and len(got) == len(want)


def test_keys_of_tiny_and_repeated_tables(spark):
    schema = "a string, b string"
    assert discovery.minimal_keys(spark.createDataFrame([], schema)) == [[]]
    assert discovery.minimal_keys(spark.createDataFrame([("x", None), ("x", None)], schema)) == []
    assert discovery.minimal_keys(spark.createDataFrame([("x", None), ("x", "y"), ("z", None)], schema)) == [["a", "b"]]


def test_whole_rows_are_compared_only_where_a_key_repeats(spark, monkeypatch):
    rows = spark.range(40).selectExpr("id AS a", "id % 7 AS b", "id div 7 AS c", "if(id < 2, 'x', string(id)) AS d")
    keys = [["a"], ["b", "c"], ["b", "d"]]
    compared, whole = [], discovery._agreements

    def counted(rows, columns, groupings):
        compared.append(rows.count())
        return whole(rows, columns, groupings)

    with monkeypatch.context() as patch:
        patch.setattr(discovery, "_agreements", counted)
        assert discovery.agreements(rows, ["a", "b", "c", "d"], [0b0001, 0b1000]) == {0b1100}
    assert compared == [2]
    assert discovery.minimal_keys(rows) == keys
    # If all digests are equal, the values decide.
    monkeypatch.setattr(discovery.F, "xxhash64", lambda *_: F.lit(7).cast("bigint"))
    assert discovery.minimal_keys(rows) == keys
