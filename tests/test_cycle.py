"""A full cycle accounts for its changes, and a second one over the same deliveries has none."""

from pricelake.plans import catalog, cycle, replies, worklist
from pricelake.schemas import CARD, PRICE_KEY
from pricelake.session import work_dir
from pricelake.sources.price_store import MonthPartitionedTable
from pricelake.sources.tables import Tables


def test_changes_are_counted_by_key_with_nulls_equal(spark):
    before = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (None, "n")], "k int, v string")
    after = spark.createDataFrame([(1, "a"), (2, "b"), (4, None), (None, "n")], "k int, v string")
    assert tuple(cycle.table_changes("t", before, after, ["k"]).first()) == ("t", 4, 1, 1, 1, 4)
    assert tuple(cycle.table_changes("t", before.limit(0), after, ["k"]).first()) == ("t", 0, 4, 0, 0, 4)


def test_repeated_keys_are_compared_by_their_greatest_values(spark):
    kind = "k int, v string, n int"
    before = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "a", 1), (None, "a", 1), (None, "a", 1)], kind)
    after = spark.createDataFrame([(1, "a", 2), (1, "b", 1), (2, "a", 1), (2, "a", 3), (None, "a", 1), (3, "a", None), (3, None, 1)], kind)
    found = cycle.table_changes("t", before, after, ["k"])
    assert tuple(found.first())[1:] == (5, 1, 1, 0, 7)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" not in plan  # a task would hold a state for every key of its rows


def test_lists_and_texts_are_compared_without_being_shuffled(spark):
    kind = "k int, a string, b string, l array<string>, n int"
    old = [(1, "x", None, ["p", None], 1), (2, "x", "y", [], 1), (3, "xy", "", None, 1), (4, "x", "y", ["p"], 1), (5, "x", "y", ["p"], None)]
    new = [(1, "x", None, [None, "p"], 1), (2, "x", "y", None, 1), (3, "x", "y", None, 1), (4, "x", "y", ["p"], 2), (5, "x", "y", ["p"], None)]
    before, after = (spark.createDataFrame(rows, kind) for rows in (old, new))
    found = cycle.table_changes("t", before, after, ["k"])
    assert tuple(found.first()) == ("t", 5, 0, 4, 0, 5)
    assert tuple(cycle.table_changes("t", before, before, ["k"]).first()) == ("t", 5, 0, 0, 0, 5)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan  # as it would be for texts, which then are sorted and shuffled too


def test_cycle_loads_everything_once(spark, small):
    t = Tables(spark, small)
    rows = {r.table_name: r for r in cycle.refresh_warehouse(spark, small).collect()}
    for r in rows.values():
        assert r.rows_after == r.rows_before + r.added - r.removed
        assert r.removed == 0 or r.table_name == "price_worklist"
    assert rows["card"].changed == rows["card_printing"].changed == 0
    assert rows["card"].rows_after == catalog.ingest_card_file(spark, small).count()
    loaded = replies.load_price_replies(spark, small)
    assert rows["price_history"].rows_after == loaded.count()
    delta = {r.change: r["count"] for r in replies.price_load_delta(spark, small).groupBy("change").count().collect()}
    assert (rows["price_history"].added, rows["price_history"].changed) == (delta["insert"], delta["update"])
    printings = catalog.ingest_printing_file(spark, small)
    assert rows["price_worklist"].rows_after == worklist.worklist(printings, loaded).count()

    root = work_dir(spark, "two-cycles")
    MonthPartitionedTable(spark, f"{root}/price_history").create(t.price_history)
    deliveries = (t.card_file_rows, t.printing_file_rows, t.price_replies)
    first = {k: v.checkpoint() for k, v in cycle.run_cycle(spark, root, *deliveries).items()}
    second = cycle.run_cycle(spark, root, *deliveries)
    for name, key in (("card", CARD.key), ("price_history", PRICE_KEY)):
        assert tuple(cycle.table_changes(name, first[name], second[name], key).first())[2:5] == (0, 0, 0)
