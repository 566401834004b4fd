"""The wide price table: fan-out, dropped rows and the incremental refresh."""

import pytest
from pyspark.sql import functions as F

from pricelake.plans import denormalized, replies
from pricelake.schemas import CARD
from pricelake.sources.tables import Tables

from test_worklist import _history, _printings


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_fan_out_and_dropped_rows(spark):
    cards = spark.createDataFrame(
        [(c, f"Card {c}", None, None, None, None, None, None, None) for c in ("c1", "c2", "c3")], CARD.schema
    )
    wide = denormalized.denormalize(_history(spark), _printings(spark), cards)
    rows = sorted((r.card_printing_unique_id, str(r.snapshot_date)) for r in wide.collect())
    # Both prices of (101, S) reach each of its two printings; the priced printing
    # without a card and the price matching no printing vanish.
    assert rows == [("p1", "2024-01-01"), ("p1", "2024-01-02"), ("p13", "2024-01-01"), ("p13", "2024-01-02")]
    assert len(wide.columns) == 26


def test_incremental_refresh_equals_full_rebuild(spark, small):
    t = Tables(spark, small)
    got = denormalized.incremental_denormalized_refresh(spark, small)
    full = denormalized.denormalize(replies.load_price_replies(spark, small), t.card_printing, t.card)
    assert got.columns == full.columns
    assert _rows(got) == _rows(full)
    assert got.filter(F.col("price").isNull()).count() == full.filter(F.col("price").isNull()).count()


def test_second_load_changes_no_month(spark, small):
    from pricelake.session import work_dir
    from pricelake.sources.price_store import MonthPartitionedTable

    t = Tables(spark, small)
    store = MonthPartitionedTable(spark, work_dir(spark, "test-only-changed") + "/price_history")
    store.create(t.price_history)
    first = replies.load_replies_into(store, t.price_replies, only_changed=True)
    assert first
    assert replies.load_replies_into(store, t.price_replies, only_changed=True) == []


def test_stopped_load_still_refreshes_every_changed_month(spark, small):
    from pricelake.session import work_dir
    from pricelake.sources.price_store import LoadInterrupted, MonthLog, MonthPartitionedTable

    t = Tables(spark, small)
    root = work_dir(spark, "test-stopped-load")
    history = MonthPartitionedTable(spark, f"{root}/price_history")
    history.create(t.price_history)
    denormalized.publish(spark, f"{root}/wide", history.read(), t.card_printing, t.card)
    full = denormalized.denormalize(replies.load_price_replies(spark, small), t.card_printing, t.card)
    wide = denormalized.wide_table(spark, f"{root}/wide", full)
    changes = MonthLog(spark, f"{root}/changes")
    with pytest.raises(LoadInterrupted):
        replies.load_replies_into(history, t.price_replies, "skip", 2, 1, only_changed=True, changes=changes)
    left = replies.load_replies_into(history, t.price_replies, only_changed=True, changes=changes)
    refreshed = denormalized.refresh_changed(wide, history, t.card_printing, t.card, changes)
    # The restart finished the staged months, so its own load found nothing to change.
    assert left == [] and len(refreshed) > 2
    assert _rows(wide.read()) == _rows(full)
    assert changes.pending() == []
