"""Reply loading checked against a plain-Python reading of the same saved replies."""

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricelake.plans import replies
from pricelake.sources.price_store import MonthPartitionedTable
from pricelake.session import work_dir
from pricelake.sources.tables import Tables

LABELS = {"Normal": "S", "Rainbow Foil": "R", "Cold Foil": "C"}


def _num(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def _price(p):
    if p is None:
        return None
    try:
        d = Decimal(str(p)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal("100000000") else None


def python_points(path, prefix=True):
    calls = pd.read_parquet(path).drop_duplicates("reply_id")
    failed = calls[calls.status != 200].groupby("run_id").batch_no.min()
    out = []
    for c in calls.itertuples():
        cut = failed.get(c.run_id)
        if prefix and cut is not None and c.batch_no >= cut:
            continue
        if c.status != 200 or c.body is None:
            continue
        body = json.loads(c.body, parse_float=Decimal)
        for i, item in enumerate(body.get("data") or []):
            id_text = item.get("tcgplayerId")
            for v_pos, v in enumerate(item.get("variants") or []):
                for p_pos, pt in enumerate(v.get("priceHistory") or []):
                    t = pt.get("t")
                    day = None
                    if t is not None and _num(t) is not None:
                        day = dt.date(1970, 1, 1) + dt.timedelta(days=int(float(t) // 86400))
                    tid = _num(id_text)
                    foil = LABELS.get(v.get("printing"))
                    price = _price(pt.get("p"))
                    if tid is None:
                        reason = "bad_id"
                    elif foil is None:
                        reason = "unknown_printing"
                    elif day is None:
                        reason = "missing_time"
                    elif pt.get("p") is not None and price is None:
                        reason = "bad_price"
                    else:
                        reason = None
                    out.append(
                        dict(
                            reply_id=c.reply_id,
                            item_pos=i,
                            variant_pos=v_pos,
                            point_pos=p_pos,
                            order=(c.run_started_at, c.run_id, c.batch_no, i, v_pos, p_pos),
                            tcgplayer_id=tid,
                            id_text=id_text,
                            printing=v.get("printing"),
                            foiling=foil,
                            condition=v.get("condition"),
                            snapshot_date=day,
                            price=price,
                            reason=reason,
                        )
                    )
    return out


def python_load(base):
    points = [p for p in python_points(f"{base}/price_replies.parquet") if p["reason"] is None]
    points.sort(key=lambda p: p["order"])
    final = {}
    for p in points:
        final[(p["tcgplayer_id"], p["foiling"], p["condition"], p["snapshot_date"])] = p["price"]
    hist = pd.read_parquet(f"{base}/price_history.parquet")
    table = {
        (r.tcgplayer_id, r.foiling, r.condition, r.snapshot_date): (None if pd.isna(r.price) else r.price)
        for r in hist.itertuples()
    }
    table.update(final)
    return table


def spark_table(df):
    return {
        (r.tcgplayer_id, r.foiling, r.condition, r.snapshot_date): r.price for r in df.collect()
    }


@pytest.mark.parametrize("which", ["small", "odd"])
def test_load_matches_python(spark, request, which):
    base = request.getfixturevalue(which)
    got = spark_table(replies.load_price_replies(spark, base))
    want = python_load(base)
    assert got == want


def test_quarantine_matches_python(spark, odd):
    got = {
        (r.reply_id, r.item_pos, r.variant_pos, r.point_pos): r.reason
        for r in replies.reply_quarantine(spark, odd).collect()
    }
    want = {
        (p["reply_id"], p["item_pos"], p["variant_pos"], p["point_pos"]): p["reason"]
        for p in python_points(f"{odd}/price_replies.parquet")
        if p["reason"] is not None
    }
    assert got == want


def test_flatten_covers_all_successful_calls(spark, small):
    got = replies.flatten_price_replies(spark, small)
    want = python_points(f"{small}/price_replies.parquet", prefix=False)
    assert got.count() == len(want)
    valid = {(p["reply_id"], p["item_pos"], p["variant_pos"], p["point_pos"]) for p in want if p["reason"] is None}
    got_valid = {
        (r.reply_id, r.item_pos, r.variant_pos, r.point_pos)
        for r in got.filter("valid").collect()
    }
    assert got_valid == valid


def test_canned_reply_flattens_and_rounds(spark):
    # A made-up reply body with a half-cent price, a day boundary, an unknown label
    # and empty arrays.
    body = json.dumps(
        {
            "data": [
                {
                    "tcgplayerId": "102",
                    "variants": [
                        {
                            "printing": "Rainbow Foil",
                            "condition": "Near Mint",
                            "priceHistory": [
                                {"t": 1704067199, "p": 1.005},
                                {"t": 1704067200, "p": 2},
                                {"t": 1704070800, "p": 2.5},
                                {"t": 1704153600, "p": None},
                            ],
                        },
                        {"printing": "Etched", "condition": "Near Mint", "priceHistory": [{"t": 1704067200, "p": 7}]},
                        {"printing": "Normal", "condition": "Near Mint", "priceHistory": []},
                    ],
                },
                {"tcgplayerId": "103", "variants": []},
            ]
        }
    )
    calls = spark.createDataFrame([(1, body)], "reply_id bigint, body string")
    rows = replies.flatten_points(calls).orderBy("variant_pos", "point_pos").collect()
    assert len(rows) == 5
    assert [str(r.snapshot_date) for r in rows[:4]] == ["2023-12-31", "2024-01-01", "2024-01-01", "2024-01-02"]
    assert [r.price for r in rows[:4]] == [Decimal("1.01"), Decimal("2.00"), Decimal("2.50"), None]
    assert rows[4].reason == "unknown_printing"
    assert all(r.valid for r in rows[:4])


def test_resume_equals_single_load_and_rerun_is_noop(spark, small):
    from pricelake.sources.tables import Tables

    t = Tables(spark, small)
    expected = spark_table(replies.load_price_replies(spark, small))
    resumed = replies.resume_price_load(spark, small, months_per_commit=2, stop_after_commits=1)
    assert spark_table(resumed) == expected
    assert resumed.count() == len(expected)

    store = MonthPartitionedTable(spark, work_dir(spark, "rerun") + "/price_history")
    store.create(t.price_history)
    replies.load_replies_into(store, t.price_replies)
    first = spark_table(store.read())
    replies.load_replies_into(store, t.price_replies)
    assert spark_table(store.read()) == first == expected


def test_fail_mode_writes_nothing(spark, odd):
    from pricelake.sources.tables import Tables

    t = Tables(spark, odd)
    store = MonthPartitionedTable(spark, work_dir(spark, "fail") + "/price_history")
    store.create(t.price_history)
    before = store.read().count()
    with pytest.raises(ValueError):
        replies.load_replies_into(store, t.price_replies, mode="fail")
    assert store.read().count() == before


def test_no_input_writes_nothing(spark, small):
    from pricelake.sources.tables import Tables

    t = Tables(spark, small)
    store = MonthPartitionedTable(spark, work_dir(spark, "empty") + "/price_history")
    store.create(t.price_history)
    assert replies.load_replies_into(store, t.price_replies.filter(F.lit(False))) == []


def test_unanswered_requests_match_python(spark, odd):
    path = f"{odd}/price_replies.parquet"
    points = [p for p in python_points(path) if p["reason"] is None]
    by_label = {(p["reply_id"], p["id_text"], p["printing"]) for p in points}
    by_id = {(p["reply_id"], p["id_text"]) for p in points}
    calls = pd.read_parquet(path).drop_duplicates("reply_id")
    failed = calls[calls.status != 200].groupby("run_id").batch_no.min()
    want = set()
    for c in calls.itertuples():
        cut = failed.get(c.run_id)
        if cut is not None and c.batch_no >= cut:
            continue
        for i, item in enumerate(json.loads(c.request)):
            label = item.get("printing")
            ok = (c.reply_id, item["tcgplayerId"], label) in by_label if label is not None else (
                (c.reply_id, item["tcgplayerId"]) in by_id
            )
            if not ok:
                want.add((c.reply_id, i, item["tcgplayerId"], label))
    got = {tuple(r) for r in replies.unanswered_requests(spark, odd).collect()}
    assert got == want


def test_same_day_conflicts_match_python(spark, odd):
    points = sorted(
        (p for p in python_points(f"{odd}/price_replies.parquet") if p["reason"] is None), key=lambda p: p["order"]
    )
    groups = {}
    for p in points:
        groups.setdefault((p["tcgplayer_id"], p["foiling"], p["condition"], p["snapshot_date"]), []).append(p["price"])
    want = {k: (len(v), v[-1]) for k, v in groups.items() if len(v) >= 2}
    got = {
        (r.tcgplayer_id, r.foiling, r.condition, r.snapshot_date): (r.points, r.kept_price)
        for r in replies.same_day_conflicts(spark, odd).collect()
    }
    assert got == want


def test_known_at_uses_only_replies_saved_by_then(spark, small, tmp_path):
    at = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    rows = pd.read_parquet(f"{small}/price_replies.parquet")
    early = rows[rows.saved_at <= pd.Timestamp(at)]
    folder = tmp_path / "tables"
    folder.mkdir()
    early.to_parquet(folder / "price_replies.parquet")
    pd.read_parquet(f"{small}/price_history.parquet").to_parquet(folder / "price_history.parquet")
    want = python_load(str(folder))
    got = spark_table(replies.price_as_known_at(spark, small, at))
    assert got == want


def test_invalid_points_are_set_aside_once(spark, small):
    from pricelake.sources.tables import Tables

    t = Tables(spark, small)
    root = work_dir(spark, "test-quarantine")
    store = MonthPartitionedTable(spark, root + "/price_history")
    store.create(t.price_history)
    for _ in range(2):
        replies.load_replies_into(store, t.price_replies, only_changed=True, quarantine=root + "/bad")
    bad = sorted(map(tuple, spark.read.parquet(root + "/bad").collect()))
    assert bad and bad == sorted(map(tuple, replies.reply_quarantine(spark, small).collect()))


def test_reply_bodies_are_not_shuffled(spark, small):
    from pricelake.sources.tables import Tables

    plan = replies.point_updates(replies.prefix_points(Tables(spark, small).price_replies))
    text = plan._jdf.queryExecution().executedPlan().toString()
    above_scans = text.split("Generate")[0]
    assert "from_json" not in above_scans and "body" not in above_scans


def test_only_calls_saved_twice_have_their_points_compared(spark, small):
    from pricelake.sources.tables import Tables

    calls = Tables(spark, small).price_replies.filter("status = 200 AND body IS NOT NULL").dropDuplicates(["reply_id"]).limit(6).checkpoint()
    twice = calls.unionByName(calls.limit(2))
    assert replies.flatten_once(twice).count() == replies.flatten_points(calls).count() > 0
    plan = replies.flatten_price_replies(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Union")


def test_a_load_parses_reply_bodies_once(spark, small, monkeypatch):
    plans = []

    def noted(points):
        plans.append(points._jdf.queryExecution().optimizedPlan().toString().lower())
        return point_updates(points)

    point_updates = replies.point_updates
    monkeypatch.setattr(replies, "point_updates", noted)
    root = work_dir(spark, "parsed-once")
    t = Tables(spark, small)
    store = MonthPartitionedTable(spark, f"{root}/price_history")
    store.create(t.price_history)
    replies.load_replies_into(store, t.price_replies, quarantine=f"{root}/bad")
    assert len(plans) == 1 and "from_json" not in plans[0] and "jsontostructs" not in plans[0]


def test_stored_points_hold_a_call_saved_twice_once(spark, small):
    calls = Tables(spark, small).price_replies.dropDuplicates(["reply_id"])
    points = replies.stored_points(calls.unionByName(calls.filter("reply_id % 3 = 0")))
    assert points.count() == points.select(*replies.POINT_POSITION).distinct().count() == replies.prefix_points(calls).count() > 0
