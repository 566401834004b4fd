"""Column functions and merge fixtures."""

from decimal import Decimal

from pyspark.sql import functions as F

from pricelake.functions.finishes import finish_label, finish_rank, label_finish
from pricelake.functions.text import bool_word, null_tokens, split_list, text_length
from pricelake.functions.values import id_to_text, to_price
from pricelake.operators.keyed import first_per_key, last_per_key
from pricelake.operators.merge import insert_if_absent


def _col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_tokens_become_null_and_other_text_is_kept(spark):
    assert _col(spark, ["X", "3", "NA", "", " NA", "null", None], null_tokens) == ["X", "3", None, None, " NA", None, None]


def test_lists_split_on_exactly_comma_space(spark):
    assert _col(spark, ["a, b,c", None, "a"], split_list) == [["a", "b,c"], None, ["a"]]


def test_lengths_ignore_trailing_spaces_only(spark):
    assert _col(spark, ["ab  ", "  ab", "ab\t", "é"], text_length) == [2, 4, 3, 1]


def test_boolean_words(spark):
    assert _col(spark, ["True", " no ", "ON", "0", "yes!", None], bool_word) == [True, False, True, False, None, None]


def test_finish_codes_and_labels(spark):
    assert _col(spark, ["S", "R", "C", "G", "X", None], finish_rank) == [0, 1, 2, 3, 4, 4]
    assert _col(spark, ["S", "R", "C", "G", None], finish_label) == ["Normal", "Rainbow Foil", "Cold Foil", None, None]
    assert _col(spark, ["Normal", "normal", "Etched", "Cold Foil"], label_finish) == ["S", None, None, "C"]


def test_id_text_truncates(spark):
    assert _col(spark, [12345678.0, 1000123.9, None], id_to_text, "double") == ["12345678", "1000123", None]


def test_prices_round_half_away_from_zero(spark):
    got = _col(spark, ["1.005", "-1.005", "2", "99999999.994", "99999999.995", "abc", None], to_price)
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("2.00"), Decimal("99999999.99"), None, None, None]


def test_first_write_wins(spark):
    stored = spark.createDataFrame([("c1", "old")], "k string, v string")
    incoming = spark.createDataFrame([("c1", "new", 1), ("c2", "first", 2), ("c2", "second", 3)], "k string, v string, pos int")
    candidates = first_per_key(incoming, ["k"], ["pos"]).select("k", "v")
    got = sorted(tuple(r) for r in insert_if_absent(stored, candidates, ["k"]).collect())
    assert got == [("c1", "old"), ("c2", "first")]


def test_order_columns_are_carried_once(spark):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, None), (2, 5, "b")], "k int, pos int, v string")
    last = last_per_key(rows, ["k"], ["pos"])
    assert sorted(map(tuple, last.select("k", "pos", "v").collect())) == [(1, 2, None), (2, 5, "b")]
    assert "max_by" not in last._jdf.queryExecution().optimizedPlan().toString()
