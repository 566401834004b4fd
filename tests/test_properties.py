"""Properties: NOT IN semantics, idempotent merges, invariance to partitioning and
session time zone."""

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelake.operators.joins import not_in_pairs
from pricelake.operators.keyed import first_per_key, last_per_key
from pricelake.operators.merge import insert_if_absent, upsert
from pricelake.plans import replies

ids = st.one_of(st.none(), st.sampled_from([1.0, 2.0, 3.0]))
finishes = st.one_of(st.none(), st.sampled_from(["S", "R", "C"]))
pairs = st.lists(st.tuples(ids, finishes), max_size=8)
stored = st.lists(st.tuples(st.sampled_from([1.0, 2.0, 4.0]), st.sampled_from(["S", "R"])), max_size=6)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _key(p):
    return (p[0] is None, p[0] or 0, p[1] is None, p[1] or "")


@SETTINGS
@given(left=pairs, right=stored)
def test_not_in_equals_sql(spark, left, right):
    schema = "tcgplayer_id double, foiling string"
    got = not_in_pairs(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), "tcgplayer_id", "foiling")
    con = duckdb.connect()
    con.execute("CREATE TABLE l (tcgplayer_id DOUBLE, foiling VARCHAR)")
    con.execute("CREATE TABLE r (tcgplayer_id DOUBLE, foiling VARCHAR)")
    if left:
        con.executemany("INSERT INTO l VALUES (?, ?)", left)
    if right:
        con.executemany("INSERT INTO r VALUES (?, ?)", right)
    want = con.execute(
        "SELECT * FROM l WHERE (tcgplayer_id, foiling) NOT IN (SELECT tcgplayer_id, foiling FROM r)"
    ).fetchall()
    assert sorted((tuple(r) for r in got.collect()), key=_key) == sorted(want, key=_key)


rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 50), st.one_of(st.none(), st.integers(0, 9))), max_size=12, unique_by=lambda r: (r[0], r[1]))


@SETTINGS
@given(target=rows, updates=rows)
def test_merges_are_idempotent(spark, target, updates):
    schema = "k string, pos int, v int"
    t = spark.createDataFrame(target, schema).select("k", "v").dropDuplicates(["k"])
    u = last_per_key(spark.createDataFrame(updates, schema), ["k"], ["pos"]).select("k", "v")
    once = upsert(t, u, ["k"])
    twice = upsert(once, u, ["k"])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    c = first_per_key(spark.createDataFrame(updates, schema), ["k"], ["pos"]).select("k", "v")
    added = insert_if_absent(t, c, ["k"])
    again = insert_if_absent(added, c, ["k"])
    assert added.count() == again.count() == len({r[0] for r in target} | {r[0] for r in updates})


def test_results_ignore_partitions_and_time_zone(spark, small):
    base = sorted(tuple(map(str, r)) for r in replies.load_price_replies(spark, small).collect())
    before = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = sorted(tuple(map(str, r)) for r in replies.load_price_replies(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert other == base


def test_utc_day_boundaries(spark):
    t = spark.createDataFrame([(1704067199.5,), (1704067200.0,), (None,)], "t double")
    from pricelake.functions.values import epoch_to_date

    got = [r[0] for r in t.select(epoch_to_date(F.col("t")).cast("string")).collect()]
    assert got == ["2023-12-31", "2024-01-01", None]


edges = st.lists(st.tuples(st.integers(0, 14), st.integers(0, 14)), max_size=20)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(links=edges)
def test_components_match_union_find(spark, links):
    from pricelake.operators.components import connected_components

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[find(f"n{a:02d}")] = find(f"n{b:02d}")
    groups = {}
    for node in {f"n{a:02d}" for pair in links for a in pair}:
        groups.setdefault(find(node), []).append(node)
    want = {n: min(g) for g in groups.values() for n in g}
    df = spark.createDataFrame([(f"n{a:02d}", f"n{b:02d}") for a, b in links], "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {n: c for n, c in want.items() if any(n in (f"n{a:02d}", f"n{b:02d}") and a != b for a, b in links)}


price_values = st.one_of(
    st.none(),
    st.decimals(min_value=-10**9, max_value=10**9, places=4, allow_nan=False, allow_infinity=False),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(price_values, st.booleans()), min_size=1, max_size=12))
def test_point_prices_round_half_away_from_zero(spark, values):
    import json
    from decimal import ROUND_HALF_UP, Decimal

    # Made-up reply body: each price written as a JSON number or as quoted text.
    history = []
    for value, as_text in values:
        if value is None:
            history.append('{"t": 1704067200, "p": null}')
        else:
            literal = format(value, "f")
            history.append('{"t": 1704067200, "p": %s}' % (json.dumps(literal) if as_text else literal))
    body = '{"data": [{"tcgplayerId": "1", "variants": [{"printing": "Normal", "condition": "Near Mint", "priceHistory": [%s]}]}]}' % ", ".join(history)
    calls = spark.createDataFrame([(1, body)], "reply_id bigint, body string")
    got = [r.price for r in replies.flatten_points(calls).orderBy("point_pos").collect()]
    want = []
    for value, _ in values:
        if value is None:
            want.append(None)
            continue
        rounded = Decimal(value).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        want.append(rounded if abs(rounded) < Decimal("100000000") else None)
    assert got == want
