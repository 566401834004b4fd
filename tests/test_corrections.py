"""Corrections of the catalog, and names that look alike."""

from itertools import combinations

from pricelake.plans.catalog import card_versions
from pricelake.plans.catalog_prices import normalize_name
from pricelake.plans.corrections import apply_corrections
from pricelake.plans.denormalized import denormalize, publish, wide_table
from pricelake.plans.similar_names import similar_card_names, similar_pairs
from pricelake.schemas import CARD
from pricelake.session import work_dir
from pricelake.sources.tables import Tables


def rows_of(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def test_wide_table_after_corrections_equals_a_rebuild(spark, small):
    t = Tables(spark, small)
    root = work_dir(spark, "test-corrections")
    prices = t.price_history
    publish(spark, f"{root}/wide", prices, t.card_printing, t.card)
    wide = wide_table(spark, f"{root}/wide", denormalize(prices, t.card_printing, t.card))
    deliveries = t.card_file_rows, t.printing_file_rows
    assert apply_corrections(wide, f"{root}/first", t.card, t.card_printing, *deliveries, prices)
    cards, printings = (spark.read.parquet(f"{root}/first/{x}") for x in ("card", "card_printing"))
    assert rows_of(cards) == rows_of(card_versions(spark, small).filter("current").select(*CARD.columns))
    assert rows_of(wide.read()) == rows_of(denormalize(prices, printings, cards))
    assert spark.read.parquet(f"{root}/first/quarantine/card_printing").filter("reason IS NULL").count() == 0
    assert apply_corrections(wide, f"{root}/second", cards, printings, *deliveries, prices) == []


def plain_pairs(names, percent=70):
    grams = {n: {n[i : i + 3] for i in range(max(1, len(n) - 2))} for n in names}
    for a, b in combinations(sorted(grams), 2):
        shared, total = len(grams[a] & grams[b]), len(grams[a] | grams[b])
        if 100 * shared >= percent * total:
            yield a, b, shared, total


def test_similar_names(spark, medium):
    got = similar_card_names(spark, medium).collect()
    t = Tables(spark, medium)
    stored = {normalize_name(r.name) for r in t.card.collect()}
    pairs = {(r.name_a, r.name_b, r.shared, r.total) for r in got}
    assert len(pairs) == len(got) and {p for p in pairs if {p[0], p[1]} <= stored} == set(plain_pairs(stored))


def test_pairs_just_at_the_limit(spark):
    # Made-up names: 7 of 10 trigrams, short names, equal ones and none.
    names = ["abcdefghij", "abcdefghijkl", "abcdefghi", "abcdefghiXYZ", "ab", "a", "", "ab", None, "zzzz", "zzzzzz", "é b", "e b"]
    for percent in (50, 70, 100):
        got = similar_pairs(spark.createDataFrame([(n,) for n in names], "name string"), percent).collect()
        assert {tuple(r)[:4] for r in got} == set(plain_pairs({n for n in names if n is not None}, percent))
    assert similar_pairs(spark.createDataFrame([], "name string")).count() == 0


def test_names_are_compared_in_full_only_after_the_cheap_tests(spark):
    names = [(f"{a}{b} of the {c}",) for a in ("Ash", "Iron", "Tide") for b in ("en", "fall") for c in ("Vale", "Vales", "North")]
    pairs = similar_pairs(spark.createDataFrame(names, "name string"))
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "array_intersect" in plan and "Join" not in plan
    assert ("ashen of the vale", "ashen of the vales") in {
        (r.name_a.lower(), r.name_b.lower()) for r in pairs.collect()
    }
