"""Outliers, load changes, refresh requests, card versions and estimates against plain Python."""

import json
import math
from collections import defaultdict
from statistics import median

import pandas as pd
import pytest

from pricelake.plans import catalog, replies, valuation, worklist

KEY = ["tcgplayer_id", "foiling", "condition", "snapshot_date"]


@pytest.fixture(scope="module")
def loaded(spark, odd):
    return replies.load_price_replies(spark, odd).checkpoint()


def test_outliers_are_far_from_the_median_of_their_window(spark, odd, loaded):
    series = defaultdict(list)
    for r in loaded.filter("price IS NOT NULL").collect():
        series[r.tcgplayer_id, r.foiling, r.condition].append((r.snapshot_date, r.price))
    want = set()
    for key, points in series.items():
        for day, price in points:
            near = [p for d, p in points if abs((d - day).days) <= 7]
            if len(near) > 2 and (price > 2 * median(near) or 2 * price < median(near)):
                want.add((*key, day, price, float(median(near)), len(near)))
    assert want
    assert {tuple(r) for r in replies.price_outliers(spark, odd).collect()} == want


def test_changes_of_a_load_bring_a_copy_up_to_date(spark, odd, loaded):
    before = spark.read.parquet(f"{odd}/price_history.parquet")
    calls = spark.read.parquet(f"{odd}/price_replies.parquet")
    delta = replies.price_load_delta(spark, odd)
    assert {r.change for r in delta.select("change").distinct().collect()} == {"insert", "update"}
    once = replies.apply_delta(before, delta).checkpoint()
    for copy in (once, replies.apply_delta(once, delta)):
        assert copy.exceptAll(loaded).isEmpty() and loaded.exceptAll(copy).isEmpty()
    assert replies.load_delta(loaded, calls).isEmpty()


def test_refresh_requests_start_with_the_oldest_prices(spark, odd):
    prices = pd.read_parquet(f"{odd}/price_history.parquet")
    catalog_pairs = set(pd.read_parquet(f"{odd}/card_printing.parquet")[["tcgplayer_id", "foiling"]].itertuples(index=False, name=None))
    limit = pd.Timestamp(prices.snapshot_date.max()) - pd.Timedelta(days=7)
    due = []
    for pair, rows in prices[prices.foiling.isin(["S", "R", "C"])].groupby(["tcgplayer_id", "foiling"]):
        latest = pd.Timestamp(rows[rows.condition == "Near Mint"].snapshot_date.max())
        if pair in catalog_pairs and (latest is pd.NaT or latest < limit):
            due.append((pd.Timestamp.min if latest is pd.NaT else latest, *pair))
    labels = {"S": "Normal", "R": "Rainbow Foil", "C": "Cold Foil"}
    want = [(str(int(i)), labels[f]) for _, i, f in sorted(due)]
    batches = worklist.price_refresh_requests(spark, odd).orderBy("batch_no").collect()
    assert [(x["tcgplayerId"], x["printing"]) for b in batches for x in json.loads(b.request)] == want
    assert [b.items for b in batches[:-1]] == [10] * (len(batches) - 1)


def test_a_version_starts_where_the_content_changes(spark, odd):
    stored = spark.read.parquet(f"{odd}/card.parquet").collect()
    rows = catalog.typed_card_rows(spark.read.parquet(f"{odd}/card_file_rows.parquet")).filter("size(violations) = 0")
    names = ["name", "color", "pitch", "cost", "power", "defense", "types", "functional_text"]
    states = defaultdict(list)
    for r in [*stored, *sorted(rows.collect(), key=lambda r: (r.file_name, r.line_no))]:
        content = [r[c] for c in names]
        if not states[r.unique_id] or states[r.unique_id][-1] != content:
            states[r.unique_id].append(content)
    got = defaultdict(list)
    for r in catalog.card_versions(spark, odd).orderBy("unique_id", "version").collect():
        got[r.unique_id].append([r[c] for c in names])
        assert r.version == len(got[r.unique_id])
        assert r.current == (r.version == len(states[r.unique_id]))
    assert got == states


def test_estimates_ignore_a_pair_s_own_price(spark, medium):
    printings = spark.read.parquet(f"{medium}/card_printing.parquet")
    prices = spark.read.parquet(f"{medium}/price_history.parquet")
    rows = valuation.estimates(printings, prices).toPandas()
    assert (rows.estimate > 0).all() and rows.estimate.map(math.isfinite).all()
    priced = rows[rows.price.notna() & (rows.price.astype(float) > 0)]
    known = priced.price.astype(float)
    error = (priced.estimate / known).map(lambda x: abs(math.log(x))).mean()
    assert error <= 1.1 * (known.median() / known).map(lambda x: abs(math.log(x))).mean()

    one = priced.iloc[0]
    own = (prices.tcgplayer_id == one.tcgplayer_id) & (prices.foiling == one.foiling)
    again = valuation.estimates(printings, prices.filter(~own)).toPandas()
    same = again[(again.tcgplayer_id == one.tcgplayer_id) & (again.foiling == one.foiling)]
    assert same.estimate.iloc[0] == pytest.approx(one.estimate)
