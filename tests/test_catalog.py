"""Catalog files: typing rules, insert-if-absent, reports and the TSV reader."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricelake.functions.text import MISSING_TOKENS
from pricelake.plans import catalog
from pricelake.schemas import CARD, CARD_PRINTING
from pricelake.sources.catalog_files import read_catalog_files
from pricelake.sources.tables import Tables

LIMITS = CARD.limits


def _tok(v):
    return None if v is None or v in MISSING_TOKENS else v


def _len(v):
    return len(v.rstrip(" "))


def python_card_violations(row):
    bad = set()
    uid, name = _tok(row["unique_id"]), _tok(row["name"])
    if uid is None:
        bad.add("unique_id")
    if name is None:
        bad.add("name")
    for c, n in LIMITS.items():
        v = _tok(row[c])
        if v is not None and _len(v) > n:
            bad.add(c)
    p = _tok(row["pitch"])
    if p is not None:
        try:
            float(p)
        except ValueError:
            bad.add("pitch")
    return sorted(bad)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_card_violations_match_python(spark, request, which):
    base = request.getfixturevalue(which)
    rows = pd.read_parquet(f"{base}/card_file_rows.parquet")
    want = {(r["file_name"], r["line_no"]): python_card_violations(r) for _, r in rows.iterrows()}
    got = {
        (r.file_name, r.line_no): list(r.violations)
        for r in catalog.parse_card_rows(spark, base).collect()
    }
    assert got == want


def python_ingest_cards(base):
    rows = pd.read_parquet(f"{base}/card_file_rows.parquet").sort_values(["file_name", "line_no"])
    stored = pd.read_parquet(f"{base}/card.parquet")
    keys = set(stored.unique_id)
    added = {}
    for _, r in rows.iterrows():
        if python_card_violations(r):
            continue
        k = r["unique_id"]
        if k in keys or k in added:
            continue
        added[k] = _tok(r["name"])
    return keys, added


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_ingest_cards_first_valid_row_wins(spark, request, which):
    base = request.getfixturevalue(which)
    keys, added = python_ingest_cards(base)
    got = catalog.ingest_card_file(spark, base)
    got_rows = {r.unique_id: r.name for r in got.collect()}
    assert got.count() == len(keys) + len(added)
    assert set(got_rows) == keys | set(added)
    for k, name in added.items():
        assert got_rows[k] == name


def test_load_report_law_and_inserted_counts(spark, medium):
    report = catalog.catalog_load_report(spark, medium).collect()
    for r in report:
        assert r.rows == r.invalid + r.inserted + r.existing + r.repeated
    t = Tables(spark, medium)
    cards = [r for r in report if r.table_name == "card_file_rows"]
    assert sum(r.inserted for r in cards) == catalog.ingest_card_file(spark, medium).count() - t.card.count()
    printings = [r for r in report if r.table_name == "printing_file_rows"]
    assert (
        sum(r.inserted for r in printings)
        == catalog.ingest_printing_file(spark, medium).count() - t.card_printing.count()
    )


def test_foreign_keys_report_only_unknown_cards(spark):
    # Made-up printing rows: a known card, no card and an unknown card.
    cards = spark.createDataFrame([("c1", "One")], "unique_id string, name string")
    card_rows = spark.createDataFrame([("f", 2, "c2")], "file_name string, line_no bigint, unique_id string")
    rows = spark.createDataFrame(
        [("p", 2, "c1"), ("p", 3, "NULL"), ("p", 4, "c9"), ("p", 5, "c2")],
        "file_name string, line_no bigint, card_unique_id string",
    )
    got = [tuple(r) for r in catalog.unknown_card_keys(rows, cards, card_rows).collect()]
    assert got == [("p", 4, "c9")]


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_tsv_reader_by_header_with_quotes_and_newlines(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up card files: reordered headers, an extra column, a quoted multi-line field.
    _write(
        os.path.join(folder, "a.tsv"),
        'Name\tUnique ID\tHealth\tPitch\tColor\tCost\tPower\tDefense\tTypes\tFunctional Text\n'
        'Alpha\tc1\t20\t1\tRed\t0\t3\t2\tAction, Attack\t"Say ""hi""\nthen\tdraw"\n',
    )
    _write(
        os.path.join(folder, "b.tsv"),
        'Unique ID\tName\tColor\tPitch\tCost\tPower\tDefense\tTypes\tFunctional Text\n'
        'c2\tBeta\tBlue\tNA\tX\t\t1\tHero\t\n',
    )
    rows = read_catalog_files(spark, [os.path.join(folder, f) for f in ("a.tsv", "b.tsv")], CARD)
    got = {r.unique_id: r for r in rows.collect()}
    assert got["c1"].functional_text == 'Say "hi"\nthen\tdraw'
    assert got["c1"].line_no == 2 and got["c1"].file_name == "a.tsv"
    assert got["c2"].name == "Beta" and got["c2"].pitch == "NA"
    typed = {r.unique_id: r for r in catalog.typed_card_rows(rows).collect()}
    assert typed["c1"].types == ["Action", "Attack"]
    assert typed["c2"].pitch is None and typed["c2"].violations == []


def test_tsv_reader_missing_header_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(os.path.join(folder, "a.tsv"), "Unique ID\tName\nc1\tAlpha\n")
    with pytest.raises(ValueError):
        read_catalog_files(spark, os.path.join(folder, "a.tsv"), CARD)


def test_catalog_load_is_rerunnable_and_fail_mode_writes_nothing(spark, small):
    t = Tables(spark, small)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/catalog"
    with pytest.raises(ValueError):
        catalog.load_catalog_files(spark, root, t.card_file_rows, t.printing_file_rows, mode="fail")
    assert spark.read.parquet(f"{root}/card").count() == 0
    first = catalog.load_catalog_files(
        spark, root, t.card_file_rows, t.printing_file_rows, mode="skip", quarantine_root=root + "/q"
    )
    rejected = spark.read.parquet(root + "/q/card").count()
    again = catalog.load_catalog_files(
        spark, root, t.card_file_rows, t.printing_file_rows, mode="skip", quarantine_root=root + "/q"
    )
    assert spark.read.parquet(root + "/q/card").count() == rejected > 0
    assert first["card"] > 0 and again == {"card": 0, "card_printing": 0}
    assert spark.read.parquet(f"{root}/card").count() == first["card"]
    assert spark.read.parquet(root + "/q/card").filter(F.col("reason").isNull()).count() == 0


def test_printing_rules(spark):
    # Made-up printing rows exercising boolean words, numbers and limits.
    cols = ["file_name", "line_no"] + CARD_PRINTING.columns
    base = {c: None for c in cols}
    rows = []
    for i, (slot, tid, edition) in enumerate(
        [(" yes ", "1000123.0", "F"), ("maybe", "pending", "FF"), ("", "NA", "U"), ("OFF", "12", "U")]
    ):
        r = dict(base, file_name="f", line_no=i + 2, unique_id=f"p{i}", expansion_slot=slot, tcgplayer_id=tid, edition=edition)
        rows.append(tuple(r[c] for c in cols))
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in cols))
    got = {r.unique_id: r for r in catalog.typed_printing_rows(df).collect()}
    assert got["p0"].expansion_slot is True and got["p0"].tcgplayer_id == 1000123.0 and got["p0"].violations == []
    assert got["p1"].violations == ["edition", "expansion_slot", "tcgplayer_id"]
    assert got["p2"].violations == ["expansion_slot"] and got["p2"].tcgplayer_id is None
    assert got["p3"].expansion_slot is False


TRUE_WORDS = {"true", "t", "yes", "y", "on", "1"}
FALSE_WORDS = {"false", "f", "no", "n", "off", "0"}


def python_printing_violations(row):
    bad = set()
    uid = _tok(row["unique_id"])
    if uid is None:
        bad.add("unique_id")
    for c, n in CARD_PRINTING.limits.items():
        v = _tok(row[c])
        if v is not None and _len(v) > n:
            bad.add(c)
    slot = _tok(row["expansion_slot"])
    word = None if slot is None else slot.strip(" ").lower()
    if word not in TRUE_WORDS | FALSE_WORDS:
        bad.add("expansion_slot")
    for c in ("image_rotation_degrees", "tcgplayer_id"):
        v = _tok(row[c])
        if v is not None:
            try:
                float(v)
            except ValueError:
                bad.add(c)
    return sorted(bad)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_printing_violations_match_python(spark, request, which):
    base = request.getfixturevalue(which)
    rows = pd.read_parquet(f"{base}/printing_file_rows.parquet")
    want = {(r["file_name"], r["line_no"]): python_printing_violations(r) for _, r in rows.iterrows()}
    got = {
        (r.file_name, r.line_no): list(r.violations)
        for r in catalog.parse_printing_rows(spark, base).collect()
    }
    assert got == want
