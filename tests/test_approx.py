"""Approximate queries stay within their stated bounds of the exact answers."""

import math

import duckdb

from pricelake.plans import catalog_prices, series

CURRENT_SQL = """
WITH m AS (SELECT DISTINCT set_id, tcgplayer_id, foiling FROM card_printing
           WHERE set_id IS NOT NULL AND tcgplayer_id IS NOT NULL AND foiling IS NOT NULL),
cur AS (SELECT tcgplayer_id, foiling, arg_max(price, snapshot_date) AS price FROM price_history
        WHERE condition = 'Near Mint' AND price IS NOT NULL GROUP BY ALL)
SELECT m.set_id, list(cur.price ORDER BY cur.price) FROM m JOIN cur USING (tcgplayer_id, foiling) GROUP BY m.set_id
"""

DISTINCT_SQL = """
SELECT CAST(date_trunc('month', snapshot_date) AS DATE), count(DISTINCT (tcgplayer_id, foiling))
FROM price_history WHERE price IS NOT NULL GROUP BY 1
"""


def _duck(base):
    con = duckdb.connect()
    for t in ("card_printing", "price_history"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


def test_quantiles_within_rank_tolerance(spark, medium):
    exact = {s: prices for s, prices in _duck(medium).execute(CURRENT_SQL).fetchall()}
    got = {r.set_id: r for r in catalog_prices.approx_price_quantiles(spark, medium).collect()}
    assert set(got) == set(exact)
    for set_id, prices in exact.items():
        n = len(prices)
        r = got[set_id]
        assert r.pairs == n
        tolerance = max(1, 0.01 * n)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks and min(abs(k - target) for k in ranks) <= tolerance


def test_distinct_pairs_within_five_percent(spark, medium):
    exact = dict(_duck(medium).execute(DISTINCT_SQL).fetchall())
    got = {r.month: r.distinct_pairs for r in series.approx_distinct_priced(spark, medium).collect()}
    assert set(got) == set(exact)
    for month, count in exact.items():
        assert abs(got[month] - count) <= 0.05 * count


CURVE_SQL = """
WITH m AS (SELECT DISTINCT set_id, tcgplayer_id, foiling FROM card_printing
           WHERE set_id IS NOT NULL AND tcgplayer_id IS NOT NULL AND foiling IS NOT NULL),
r AS (SELECT m.set_id, p.snapshot_date, p.price FROM price_history p JOIN m USING (tcgplayer_id, foiling)
      WHERE p.condition = 'Near Mint' AND p.price IS NOT NULL),
f AS (SELECT set_id, min(snapshot_date) AS d0 FROM r GROUP BY set_id)
SELECT r.set_id, CAST(r.snapshot_date - f.d0 AS INTEGER), list(r.price ORDER BY r.price)
FROM r JOIN f USING (set_id) GROUP BY 1, 2
"""


def test_release_curve_counts_and_median_rank(spark, medium):
    exact = {(s, a): prices for s, a, prices in _duck(medium).execute(CURVE_SQL).fetchall()}
    got = {(r.set_id, r.age_days): r for r in catalog_prices.set_release_curve(spark, medium).collect()}
    assert set(got) == set(exact)
    for k, prices in exact.items():
        r = got[k]
        n = len(prices)
        assert r.pairs == n
        target = math.ceil(0.5 * n)
        ranks = [i + 1 for i, p in enumerate(prices) if p == r.median_price]
        assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * n)
