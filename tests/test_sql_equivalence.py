"""Queries that SQL can state are compared with their SQL, run by DuckDB."""

import decimal
import math

import duckdb
import pytest

from pricelake.plans import catalog, catalog_prices, replies, series, worklist

CASES = {
    "best_finish_printings": (worklist.best_finish_printings, worklist.BEST_FINISH_PRINTINGS_SQL),
    "worklist_exclusions": (worklist.worklist_exclusions, worklist.WORKLIST_EXCLUSIONS_SQL),
    "reply_save_delays": (replies.reply_save_delays, replies.REPLY_SAVE_DELAYS_SQL),
    "latest_price_per_series": (series.latest_price_per_series, series.LATEST_PRICE_PER_SERIES_SQL),
    "price_change_events": (series.price_change_events, series.PRICE_CHANGE_EVENTS_SQL),
    "price_gap_fill": (series.price_gap_fill, series.PRICE_GAP_FILL_SQL),
    "price_gaps": (series.price_gaps, series.PRICE_GAPS_SQL),
    "condition_spread": (series.condition_spread, series.CONDITION_SPREAD_SQL),
    "monthly_price_summary": (series.monthly_price_summary, series.MONTHLY_PRICE_SUMMARY_SQL),
    "series_volatility": (series.series_volatility, series.SERIES_VOLATILITY_SQL),
    "rolling_week_average": (series.rolling_week_average, series.ROLLING_WEEK_AVERAGE_SQL),
    "price_intervals": (series.price_intervals, series.PRICE_INTERVALS_SQL),
    "stale_series": (series.stale_series, series.STALE_SERIES_SQL),
    "price_key_check": (series.price_key_check, series.PRICE_KEY_CHECK_SQL),
    "finish_premium": (series.finish_premium, series.FINISH_PREMIUM_SQL),
    "daily_set_price_index": (catalog_prices.daily_set_price_index, catalog_prices.DAILY_SET_PRICE_INDEX_SQL),
    "top_movers_per_set": (catalog_prices.top_movers_per_set, catalog_prices.TOP_MOVERS_PER_SET_SQL),
    "card_price_range": (catalog_prices.card_price_range, catalog_prices.CARD_PRICE_RANGE_SQL),
    "price_coverage_by_set": (catalog_prices.price_coverage_by_set, catalog_prices.PRICE_COVERAGE_BY_SET_SQL),
    "orphan_prices": (catalog_prices.orphan_prices, catalog_prices.ORPHAN_PRICES_SQL),
    "shared_product_fanout": (catalog_prices.shared_product_fanout, catalog_prices.SHARED_PRODUCT_FANOUT_SQL),
    "card_type_counts": (catalog_prices.card_type_counts, catalog_prices.CARD_TYPE_COUNTS_SQL),
    "set_rarity_finish_cube": (catalog_prices.set_rarity_finish_cube, catalog_prices.SET_RARITY_FINISH_CUBE_SQL),
    "check_primary_keys": (catalog.check_primary_keys, catalog.CHECK_PRIMARY_KEYS_SQL),
    "check_required_columns": (catalog.check_required_columns, catalog.CHECK_REQUIRED_COLUMNS_SQL),
    "check_text_limits": (catalog.check_text_limits, catalog.CHECK_TEXT_LIMITS_SQL),
    "check_card_foreign_keys": (catalog.check_card_foreign_keys, catalog.CHECK_CARD_FOREIGN_KEYS_SQL),
    "successful_reply_prefix": (replies.successful_reply_prefix, replies.SUCCESSFUL_REPLY_PREFIX_SQL),
    "reply_runs_summary": (replies.reply_runs_summary, replies.REPLY_RUNS_SUMMARY_SQL),
    "rerequested_products": (replies.rerequested_products, replies.REREQUESTED_PRODUCTS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") else v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(odd):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("card", "card_printing", "price_history", "card_file_rows", "printing_file_rows", "price_replies"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{odd}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_sql_on_odd_tables(spark, odd, duck, name):
    fn, sql = CASES[name]
    got = _rows(tuple(r) for r in fn(spark, odd).collect())
    want = _rows(duck.execute(sql).fetchall())
    assert got == want
