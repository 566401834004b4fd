"""Long lines, wide files, equal file names, null key parts and reply ids."""

import datetime as dt

from pyspark.sql import functions as F

from pricelake.session import work_dir
from pricelake.sources.price_store import MonthPartitionedTable
from pricelake.functions.text import number
from pricelake.operators.merge import upsert
from pricelake.schemas import CARD
from pricelake.sources.catalog_files import read_catalog_files
from pricelake.sources.exchange import csv_fields
from pricelake.sources.price_service import as_saved_replies


def test_long_csv_fields(spark):
    # Made-up lines.
    lines = ["a,b", '"' + "x" * 100_000 + '",b', '"' + '""' * 50_000 + '"', ",".join("c" * 50_000), '"open,b']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    sizes = {r.i: r.n for r in df.select("i", F.size(csv_fields(F.col("line"))).alias("n")).collect()}
    assert [sizes[i] for i in range(4)] == [2, 2, 1, 50_000] and sizes[4] in (-1, None)


def test_only_decimal_numbers(spark):
    df = spark.createDataFrame([(x,) for x in ("12", " 1.5 ", "-.5", "1e3", "12d", "3f", "0x1p3", "Infinity", "NaN", "")], "x string")
    assert [r[0] for r in df.select(number(F.col("x"))).collect()] == [12.0, 1.5, -0.5, 1000.0] + [None] * 6


def test_null_key_parts_are_updated_not_added(spark):
    rows = spark.createDataFrame([(1, None, 5), (2, "a", 6)], "id int, part string, v int")
    again = upsert(rows, rows.withColumn("v", F.col("v") + 1), ["id", "part"])
    assert sorted(r.v for r in again.collect()) == [6, 7]


def test_files_of_one_name_and_many_columns(spark, tmp_path):
    extra = [f"Extra {i}" for i in range(300)]
    for folder in ("a", "b"):
        (tmp_path / folder).mkdir()
        header = extra + list(CARD.headers)
        record = ["-"] * 300 + [f"{folder}{i}" for i in range(len(CARD.headers))]
        (tmp_path / folder / "card.tsv").write_text("\t".join(header) + "\n" + "\t".join(record) + "\n")
    rows = read_catalog_files(spark, [str(tmp_path / x / "card.tsv") for x in "ab"], CARD).collect()
    first = next(iter(CARD.headers.values()))
    assert {(r.file_name, r.line_no, r[first]) for r in rows} == {("card.tsv", 2, "a0"), ("card.tsv", 2, "b0")}


def test_reply_ids_of_long_runs_do_not_meet(spark):
    fetched = spark.createDataFrame(
        [(b, dt.datetime(2025, 1, 1), 200, "[]", None) for b in (0, 1_500_000)],
        "batch_no long, fetched_at timestamp, status int, request string, body string",
    )
    started = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    first = [r.reply_id for r in as_saved_replies(fetched, 7, started).collect()]
    second = [r.reply_id for r in as_saved_replies(fetched, 8, started, max(first)).collect()]
    assert len({*first, *second}) == 4 and min(second) > max(first)


def test_files_of_a_month_do_not_grow_with_the_tasks(spark):
    rows = spark.range(4000).selectExpr(
        "CAST(id AS double) AS tcgplayer_id", "'S' AS foiling", "'Near Mint' AS condition",
        "date_add(DATE'2025-01-01', CAST(id % 59 AS int)) AS snapshot_date", "CAST(1 AS decimal(10,2)) AS price",
    )
    for tasks in (2, 40):
        store = MonthPartitionedTable(spark, work_dir(spark, "files"))
        store.create(rows.repartition(tasks))
        assert len(store.read().inputFiles()) == 2
        assert store.read().count() == 4000
