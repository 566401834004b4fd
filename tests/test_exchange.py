"""CSV exchange: exact round trips, bad-row handling and export upserts."""

import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from pricelake.plans import exchange
from pricelake.schemas import CARD, PRICE_HISTORY, PRICE_KEY
from pricelake.sources.exchange import csv_fields, csv_records, export_csv, load_csv
from pricelake.sources.price_store import MonthPartitionedTable
from pricelake.sources.tables import Tables
from pricelake.session import work_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replicate_round_trip_is_exact(spark, odd):
    t = Tables(spark, odd)
    root = work_dir(spark, "test-replicate")
    tables = {"card": t.card, "card_printing": t.card_printing, "price_history": t.price_history}
    report = {r.table_name: r for r in exchange.replicate(spark, tables, f"{root}/x", f"{root}/w").collect()}
    for name, df in tables.items():
        r = report[name]
        assert r.exported == r.loaded + r.rejected == df.count()
        assert r.rejected == 0
        loaded = spark.read.parquet(f"{root}/w/{name}")
        assert _rows(loaded) == _rows(df)


def test_round_trip_keeps_nulls_empties_quotes_and_newlines(spark):
    # Made-up card rows with awkward text.
    rows = [
        ("c1", "Name", None, 1.0, "", "  pad  ", 'q"t', ["a", "b, c"], "line1\nline2"),
        ("c2", "Ünïcode ✓", "Red", None, "X", None, "1", [], ""),
        ("c3", "Third", "Blue", 3.0, "0", "1", "2", None, ",comma,"),
    ]
    df = spark.createDataFrame(rows, CARD.schema)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/card"
    export_csv(df, CARD, path)
    loaded = load_csv(spark, CARD, path)
    assert loaded.filter(F.col("reason").isNotNull()).count() == 0
    assert _rows(loaded.drop("reason")) == _rows(df)


def test_bad_rows_are_rejected_with_a_reason(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up export: one good row, too few fields, too many, a bad date, a NULL key
    # part and a two-letter finish.
    with open(f"{folder}/part-0.csv", "w") as fh:
        fh.write(
            "tcgplayer_id,foiling,condition,snapshot_date,price\n"
            "1000123.0,S,Near Mint,2024-01-01,1.50\n"
            "1000123,S\n"
            "1000123,S,Near Mint,2024-01-02,1.00,9\n"
            "1000123,S,Near Mint,2024-02-30,1.00\n"
            ",S,Near Mint,2024-01-03,1.00\n"
            "1000123,SS,Near Mint,2024-01-04,1.00\n"
        )
    loaded = load_csv(spark, PRICE_HISTORY, folder).collect()
    assert len(loaded) == 6
    assert sum(r.reason is None for r in loaded) == 1
    good = [r for r in loaded if r.reason is None][0]
    assert good.price == Decimal("1.50") and good.tcgplayer_id == 1000123.0




def test_price_lines_parse(spark):
    # Made-up export lines.
    lines = spark.createDataFrame(
        [
            ("f", 1, "tcgplayer_id,foiling,condition,snapshot_date,price"),
            ("f", 2, '1000068,"R","Near Mint",2023-08-08,0.27'),
            ("f", 3, "1000002,S,Near Mint,2026-11-04,"),
            ("f", 4, '1000002,"",Near Mint,2026-11-04,1'),
            ("f", 5, "1000074,R,Near Mint,2025-12-10,123456789.00"),
            ("f", 6, '1000074,R,"Near, Mint",2025-12-10,1.005'),
            ("f", 7, '1000074,R,"bad,2025-12-10,1'),
            ("f", 8, "1000002,S, Near Mint ,2026-11-04,2"),
        ],
        "file_name string, line_no bigint, line string",
    )
    got = {r.line_no: r for r in exchange.parse_price_lines(lines).collect()}
    assert 1 not in got and len(got) == 7
    assert got[2].accepted and got[2].foiling == "R" and got[2].price == Decimal("0.27")
    assert got[3].accepted and got[3].price is None
    assert got[4].accepted and got[4].foiling == ""
    assert not got[5].accepted and got[5].reason
    assert got[6].accepted and got[6].condition == "Near, Mint" and got[6].price == Decimal("1.01")
    assert not got[7].accepted
    assert got[8].accepted and got[8].condition == " Near Mint "


def test_csv_fields_split(spark):
    df = spark.createDataFrame([('a,"b,""c""",,""',), (',x',)], "line string")
    got = [r[0] for r in df.select(csv_fields(F.col("line"))).collect()]
    assert got == [["a", 'b,"c"', None, ""], [None, "x"]]


def test_export_upsert_rewrites_only_changed_months_and_rerun_is_noop(spark, small):
    t = Tables(spark, small)
    store = MonthPartitionedTable(spark, work_dir(spark, "test-upsert") + "/price_history")
    store.create(t.price_history)
    months = exchange.upsert_export_into(store, t.price_export_lines)
    assert months
    expected = _rows(exchange.upsert_price_history(spark, small))
    assert _rows(store.read().select(*PRICE_HISTORY.columns)) == expected
    assert exchange.upsert_export_into(store, t.price_export_lines) == []
    assert store.read().groupBy(*PRICE_KEY).count().filter("count > 1").count() == 0


def python_price_line(line):
    import csv
    import datetime as dt
    from decimal import ROUND_HALF_UP, InvalidOperation

    try:
        fields = next(csv.reader([line], quotechar='"', doublequote=True, strict=True, quoting=csv.QUOTE_NOTNULL))
    except csv.Error:
        return None
    if len(fields) != 5:
        return None
    tid, foil, cond, day, price = fields
    try:
        tid = float(tid)
    except (TypeError, ValueError):
        return None
    if foil is None or len(foil) > 1 or cond is None or len(cond) > 32:
        return None
    try:
        if day is None or len(day) != 10 or day[4] != "-" or day[7] != "-":
            return None
        day = dt.date.fromisoformat(day)
    except ValueError:
        return None
    if price is not None:
        try:
            price = Decimal(price.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None
        if abs(price) >= Decimal("100000000"):
            return None
    return (tid, foil, cond, day, price)


def test_price_lines_match_python_csv(spark, odd):
    import pandas as pd

    lines = pd.read_parquet(f"{odd}/price_export_lines.parquet")
    want = {
        (r.file_name, r.line_no): python_price_line(r.line) for r in lines.itertuples() if r.line_no > 1
    }
    got = {
        (r.file_name, r.line_no): (
            (r.tcgplayer_id, r.foiling, r.condition, r.snapshot_date, r.price) if r.accepted else None
        )
        for r in exchange.load_price_export(spark, odd).collect()
    }
    assert got == want


def test_export_lines_load_accounts_for_every_line(spark, small):
    t = Tables(spark, small)
    root = work_dir(spark, "test-export-load")
    counts = exchange.load_export_lines(spark, t.price_export_lines, f"{root}/prices", f"{root}/rejects")
    data_lines = t.price_export_lines.filter("line_no > 1").count()
    assert counts["accepted"] + counts["rejected"] == data_lines
    assert spark.read.parquet(f"{root}/prices").count() == counts["accepted"]
    rejects = spark.read.parquet(f"{root}/rejects")
    assert rejects.count() == counts["rejected"]
    assert rejects.filter("reason IS NULL").count() == 0


def test_one_large_file_is_loaded_by_many_tasks(spark, medium):
    text = CARD.columns.index("functional_text")
    cards = [list(r) for r in Tables(spark, medium).card.select(*CARD.columns).collect()]
    for i, row in enumerate(cards):  # made-up texts: quotes and newlines, some of many lines
        if i % 3 == 0:
            row[text] = f'"{i}",\n\n"quoted"\n' + "line, of text\n" * (40 if i % 50 == 0 else 1)
    df = spark.createDataFrame([tuple(r) for r in cards], CARD.schema)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/card"
    export_csv(df.coalesce(1), CARD, path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500b")
    try:
        lines = spark.read.text(path)
        assert lines.select("_metadata.file_path").distinct().count() == 1
        assert lines.select("_metadata.file_block_start").distinct().count() > 10
        loaded = load_csv(spark, CARD, path).collect()
        numbers = sorted(r.number for r in csv_records(spark, path).select("number").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert all(r.reason is None for r in loaded)
    assert sorted((tuple(r)[:-1] for r in loaded), key=repr) == _rows(df)
    assert numbers == list(range(1, len(cards) + 2))
