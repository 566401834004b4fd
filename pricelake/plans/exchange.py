"""Warehouse exchange jobs: replicate the stored tables through CSV, load exported
price lines with per-line accept/reject, and upsert accepted prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.text import number
from pricelake.functions.values import to_price
from pricelake.operators.keyed import last_per_key
from pricelake.schemas import CARD, CARD_PRINTING, PRICE_HISTORY, PRICE_KEY, TABLES
from pricelake.session import work_dir
from pricelake.sources.exchange import csv_fields, export_csv, load_csv, write_table
from pricelake.sources.price_store import MonthPartitionedTable, path_exists
from pricelake.sources.tables import Tables

PRICE_FIELDS = 5
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Typed price rows of exported CSV lines (header line 1 of each file skipped).

    Every data line gives one row: accepted lines carry their typed values and a
    NULL reason; rejected lines carry NULL values and the first rule they break.
    """
    data = lines.filter(F.col("line_no") > 1).withColumn("_f", csv_fields(F.col("line")))
    f = [F.col("_f")[i] for i in range(PRICE_FIELDS)]
    tid = number(f[0])
    day = F.when(f[3].rlike(DATE_PATTERN), f[3].try_cast("date"))
    price = to_price(f[4])
    reason = (
        F.when(F.col("_f").isNull(), "malformed_quotes")
        .when(F.size("_f") != PRICE_FIELDS, F.concat(F.lit("field_count:"), F.size("_f").cast("string")))
        .when(tid.isNull(), "bad_tcgplayer_id")
        .when(f[1].isNull(), "missing_foiling")
        .when(F.char_length(f[1]) > 1, "foiling_too_long")
        .when(f[2].isNull(), "missing_condition")
        .when(F.char_length(f[2]) > 32, "condition_too_long")
        .when(day.isNull(), "bad_snapshot_date")
        .when(f[4].isNotNull() & price.isNull(), "bad_price")
    )
    ok = reason.isNull()
    return data.select(
        "file_name",
        "line_no",
        ok.alias("accepted"),
        F.when(ok, tid).alias("tcgplayer_id"),
        F.when(ok, f[1]).alias("foiling"),
        F.when(ok, f[2]).alias("condition"),
        F.when(ok, day).alias("snapshot_date"),
        F.when(ok, price).alias("price"),
        reason.alias("reason"),
    )


def export_updates(parsed: DataFrame) -> DataFrame:
    """Accepted rows, the last line per key by (file_name, line_no) winning."""
    accepted = parsed.filter(F.col("accepted")).select(*PRICE_KEY, "price", "file_name", "line_no")
    return last_per_key(accepted, PRICE_KEY, ["file_name", "line_no"]).select(*PRICE_KEY, "price")


def load_price_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the exported price lines: accepted rows go to a warehouse table, rejected lines
    to another. Returns every line, typed or with the reason of its rejection."""
    lines = Tables(spark, base_dir).price_export_lines
    root = work_dir(spark, "export-load")
    parsed = parse_price_lines(lines).checkpoint()
    keep_parsed(parsed, lines, f"{root}/prices", f"{root}/rejected")
    return parsed


def upsert_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the accepted exported price rows into a copy of price history, rewriting only
    the months that change; returns the table."""
    t = Tables(spark, base_dir)
    history = MonthPartitionedTable(spark, work_dir(spark, "export-upsert") + "/price_history")
    history.create(t.price_history)
    upsert_export_into(history, t.price_export_lines)
    return history.read()


def append_accepted(parsed: DataFrame, warehouse_path: str) -> None:
    """Append accepted exported rows to the warehouse price table."""
    write_table(parsed.filter(F.col("accepted")).select(*PRICE_HISTORY.columns), warehouse_path, "append")


def keep_parsed(parsed: DataFrame, lines: DataFrame, warehouse_path: str, rejects_path: str) -> None:
    """Append accepted rows to the warehouse table and rejected lines, with their reason, to another."""
    append_accepted(parsed, warehouse_path)
    rejected = parsed.filter(~F.col("accepted")).join(
        lines.select("file_name", "line_no", "line"), ["file_name", "line_no"]
    )
    rejected.select("file_name", "line_no", "line", "reason").write.mode("append").parquet(rejects_path)


def load_export_lines(
    spark: SparkSession, lines: DataFrame, warehouse_path: str, rejects_path: str
) -> dict[str, int]:
    """Load exported price lines without stopping at bad ones: accepted rows are
    appended to the warehouse table, rejected lines are kept with their reason.

    The lines are parsed once (checkpointed) so both writes and the counts read the
    same parse; accepted plus rejected equals the data lines.
    """
    parsed = parse_price_lines(lines).checkpoint()
    keep_parsed(parsed, lines, warehouse_path, rejects_path)
    counts = parsed.agg(
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected"),
    ).first()
    return {"accepted": counts["accepted"], "rejected": counts["rejected"]}


def upsert_export_into(store: MonthPartitionedTable, lines: DataFrame) -> list[str]:
    """Upsert accepted exported rows into a month-partitioned price table,
    rewriting only the months whose rows change."""
    # The upsert reads its updates several times: parse once.
    return store.upsert(export_updates(parse_price_lines(lines)).checkpoint(), only_changed=True)


def replicate(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    export_root: str,
    warehouse_root: str,
    mode: str = "overwrite",
) -> DataFrame:
    """Export each table as CSV, load it back into typed warehouse tables skipping bad
    rows, and report exported, loaded and rejected rows per table.

    Each export is parsed once and persisted, so counting and writing read the
    same parse; rejected rows are kept next to the table with their reason.
    """
    report = []
    for name, df in tables.items():
        spec = TABLES[name]
        export_path = f"{export_root}/{name}"
        table_path = f"{warehouse_root}/{name}"
        export_csv(df, spec, export_path)
        exported = df.count()
        loaded = load_csv(spark, spec, export_path).persist()
        accepted = loaded.filter(F.col("reason").isNull()).drop("reason")
        rejected = loaded.filter(F.col("reason").isNotNull())
        if mode == "overwrite" or not path_exists(spark, table_path):
            write_table(accepted, table_path, "overwrite")
        else:
            write_table(accepted, table_path, "append")
        rejected.write.mode("overwrite").parquet(f"{warehouse_root}/_rejected/{name}")
        counts = loaded.agg(
            F.lit(exported).cast("bigint").alias("exported"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("loaded"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        ).withColumn("table_name", F.lit(name))
        report.append(counts.select("table_name", "exported", "loaded", "rejected").collect()[0])
        loaded.unpersist()
    return spark.createDataFrame(report, "table_name string, exported bigint, loaded bigint, rejected bigint")


def replicate_tables(spark: SparkSession, base_dir: str, mode: str = "overwrite") -> DataFrame:
    """Round-trip card, card_printing and price_history through CSV exports into a
    typed warehouse folder; one report row per table."""
    t = Tables(spark, base_dir)
    root = work_dir(spark, "replicate")
    return replicate(
        spark,
        {CARD.name: t.card, CARD_PRINTING.name: t.card_printing, PRICE_HISTORY.name: t.price_history},
        f"{root}/export",
        f"{root}/warehouse",
        mode,
    )
