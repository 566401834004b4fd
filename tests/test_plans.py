"""Plan checks: built-in expressions only (no Python evaluation) except where Spark
has no built-in, and no nested-loop join except against a single row."""

import re

import pytest

from pricelake.plans import catalog, catalog_prices, denormalized, exchange, families, replies, series, worklist

QUERIES = {
    "denormalized_prices": denormalized.denormalized_prices,
    "price_worklist": worklist.price_worklist,
    "best_finish_printings": worklist.best_finish_printings,
    "worklist_exclusions": worklist.worklist_exclusions,
    "price_request_batches": worklist.price_request_batches,
    "latest_price_per_series": series.latest_price_per_series,
    "price_change_events": series.price_change_events,
    "price_gap_fill": series.price_gap_fill,
    "monthly_price_summary": series.monthly_price_summary,
    "series_volatility": series.series_volatility,
    "rolling_week_average": series.rolling_week_average,
    "price_intervals": series.price_intervals,
    "stale_series": series.stale_series,
    "approx_distinct_priced": series.approx_distinct_priced,
    "finish_premium": series.finish_premium,
    "daily_set_price_index": catalog_prices.daily_set_price_index,
    "approx_price_quantiles": catalog_prices.approx_price_quantiles,
    "top_movers_per_set": catalog_prices.top_movers_per_set,
    "card_price_range": catalog_prices.card_price_range,
    "duplicate_card_names": catalog_prices.duplicate_card_names,
    "parse_printing_rows": catalog.parse_printing_rows,
    "ingest_printing_file": catalog.ingest_printing_file,
    "catalog_load_report": catalog.catalog_load_report,
    "check_text_limits": catalog.check_text_limits,
    "load_price_replies": replies.load_price_replies,
    "unanswered_requests": replies.unanswered_requests,
    "reply_runs_summary": replies.reply_runs_summary,
    "load_price_export": exchange.load_price_export,
    "upsert_price_history": exchange.upsert_price_history,
    "product_groups": families.product_groups,
}
PYTHON_ALLOWED = {"duplicate_card_names"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_shape(spark, small, name):
    plan = _plan(QUERIES[name](spark, small))
    if name not in PYTHON_ALLOWED:
        assert not any(node in plan for node in PYTHON_NODES), plan
    loops = plan.count("BroadcastNestedLoopJoin")
    single_rows = len(re.findall(r"(GlobalLimit|CollectLimit|Limit) 1\b", plan))
    assert loops <= single_rows, plan
    assert "CartesianProduct" not in plan


def test_scans_read_only_needed_columns(spark, small):
    df = series.stale_series(spark, small)
    scans = df._jdf.queryExecution().executedPlan().toString()
    assert "price" not in re.findall(r"ReadSchema: struct<([^>]*)>", scans)[0].replace("snapshot_date", "")
