"""Data-quality operators and the starter models' declared checks."""

import pytest
from pyspark.sql import functions as F

from pricelake.operators.quality import (
    apply_defaults,
    check_foreign_key,
    check_limits,
    check_primary_key,
    check_unique,
)
from pricelake.plans import starter_models
from pricelake.schemas import CARD_PRINTING, spec_for


def test_starter_model_outcomes(spark):
    got = starter_models.model_checks(spark)
    assert got == {
        ("first", "unique"): 0,
        ("first", "not_null"): 1,
        ("second", "unique"): 0,
        ("second", "not_null"): 0,
    }


def test_foreign_key_reports_only_unknown_parents(spark):
    child = spark.createDataFrame([("p1", "c1"), ("p2", None), ("p3", "c9")], "unique_id string, card_unique_id string")
    parent = spark.createDataFrame([("c1",)], "unique_id string")
    got = [r.unique_id for r in check_foreign_key(child, parent, "card_unique_id", "unique_id").collect()]
    assert got == ["p3"]


def test_primary_key_and_unique(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "b")], "k int, v string")
    keys = {tuple(r) for r in check_primary_key(df, ["k", "v"]).collect()}
    assert keys == {(1, "a", 2), (2, None, 1), (None, "b", 1)}
    assert [tuple(r) for r in check_unique(df, "v").collect()] == [("a", 2)]


def test_limits_ignore_trailing_spaces(spark):
    df = spark.createDataFrame([("p1", "AB", "R  "), ("p2", "A", "RR")], "unique_id string, edition string, rarity string")
    got = {(r.unique_id, r.column_name, r.length) for r in check_limits(df, CARD_PRINTING).collect()}
    assert got == {("p1", "edition", 2), ("p2", "rarity", 2)}


def test_defaults_apply_only_to_omitted_columns(spark):
    omitted = spark.createDataFrame([("p1",)], "unique_id string")
    assert apply_defaults(omitted, CARD_PRINTING).first().expansion_slot is False
    explicit = spark.createDataFrame([("p1", None)], "unique_id string, expansion_slot boolean")
    assert apply_defaults(explicit, CARD_PRINTING).filter(F.col("expansion_slot").isNull()).count() == 1


def test_unknown_entity_is_an_error():
    assert spec_for("card").name == "card"
    with pytest.raises(ValueError):
        spec_for("cards")


def test_register_table_keeps_existing_data(spark):
    import tempfile

    from pricelake.schemas import PRICE_HISTORY
    from pricelake.sources.tables import register_table

    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/prices"
    table = register_table(spark, PRICE_HISTORY, path, "prices_registered")
    assert table.columns == PRICE_HISTORY.columns and table.count() == 0
    spark.sql("INSERT INTO prices_registered VALUES (1.0, 'S', 'Near Mint', DATE'2024-01-01', 1.50)")
    again = register_table(spark, PRICE_HISTORY, path, "prices_registered")
    assert again.count() == 1
