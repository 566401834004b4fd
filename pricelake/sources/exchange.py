"""CSV exchange: whole-table exports and typed, bad-row-tolerant bulk loads.

Exports are headed, comma-separated, quotes doubled, NULL as an empty unquoted
field and an empty string as ``""``; arrays travel as JSON text. One file is loaded
by many tasks, also when its fields hold newlines (``csv_records``). Loads bind
columns by position, parse every column once as text, and split rows into
accepted and rejected (with a reason) instead of stopping at the first bad row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.functions.text import text_length
from pricelake.functions.values import to_price
from pricelake.schemas import TableSpec

CORRUPT = "_corrupt_record"
# Never present in exported text: makes the reader tell an unquoted empty field
# (NULL) from a quoted empty one (empty string).
NULL_SENTINEL = "\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_SENTINEL,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
}


def _is_array(t: T.DataType) -> bool:
    return isinstance(t, T.ArrayType)


def to_exchange_text(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Table rows with arrays encoded as JSON text (NULL stays NULL)."""
    return df.select(
        *[
            (F.to_json(F.col(f.name)) if _is_array(f.dataType) else F.col(f.name)).alias(f.name)
            for f in spec.schema.fields
        ]
    )


def export_csv(df: DataFrame, spec: TableSpec, path: str) -> None:
    """Write the whole table as headed CSV, replacing the previous export."""
    to_exchange_text(df, spec).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of CSV files as text (``record``), with ``file`` and their ``number`` in it.

    Files are read in blocks, by as many tasks as Spark has splits. A line starts a record if
    an even number of quotes stands before it in the file. Within a block, lines are told
    apart by the quotes since the block's start; sums over the blocks before it, one row
    each, then tell which of them start records and how many came earlier. Only lines of
    records that hold newlines are brought together.
    """
    block = ["file", "_block"]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"),
        F.col("value").alias("record"),
        (F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("_quotes"),
    )
    in_block = Window.partitionBy(*block).orderBy("_line").rowsBetween(Window.unboundedPreceding, 0)
    odd = (F.sum("_quotes").over(in_block) - F.col("_quotes")) % 2
    lines = lines.withColumn("_odd", odd).withColumn("_odd_lines", F.sum("_odd").over(in_block)).withColumn(
        "_even_lines", F.sum(1 - F.col("_odd")).over(in_block)
    )
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.when(F.col("_inside") == 0, F.col("_even")).otherwise(F.col("_all") - F.col("_even"))
    blocks = (
        lines.groupBy(*block)
        .agg(F.sum("_quotes").alias("_q"), F.sum(1 - F.col("_odd")).alias("_even"), F.count(F.lit(1)).alias("_all"))
        .withColumn("_inside", F.coalesce(F.sum("_q").over(earlier), F.lit(0)) % 2)
        .withColumn("_before", F.coalesce(F.sum(starts).over(earlier), F.lit(0)))
        .select(*block, "_inside", "_before")
    )
    started = F.when(F.col("_inside") == 0, F.col("_even_lines")).otherwise(F.col("_odd_lines"))
    numbered = lines.join(blocks, block).withColumn("number", F.col("_before") + started)
    whole = (F.col("_odd") == F.col("_inside")) & (F.col("_quotes") % 2 == 0)
    parts = F.array_sort(F.collect_list(F.struct("_block", "_line", "record")))
    joined = numbered.filter(~whole).groupBy("file", "number").agg(F.array_join(parts["record"], "\n").alias("record"))
    records = numbered.filter(whole).select("file", "number", "record").unionByName(joined)
    return records.withColumn("record", F.regexp_replace("record", r"\r\z", ""))


def read_exchange_text(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Read exported CSV by column position, every column as text, plus the raw
    record of rows with the wrong number of fields."""
    schema = T.StructType(
        [T.StructField(f.name, T.StringType()) for f in spec.schema.fields]
        + [T.StructField(CORRUPT, T.StringType())]
    )
    rows = csv_records(spark, path).filter("number > 1 AND record <> ''")
    return rows.select(F.from_csv("record", schema.toDDL(), READ_OPTIONS).alias("_row")).select("_row.*")


def _typed(c: Column, t: T.DataType) -> Column:
    if _is_array(t):
        return F.from_json(c, t)
    if isinstance(t, T.DecimalType):
        return to_price(c) if (t.precision, t.scale) == (10, 2) else c.try_cast(t)
    return c.try_cast(t)


def type_exchange_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast text columns to the table schema and name the first broken rule.

    Rules, in order: wrong field count, a required value missing, a failed cast,
    text over its declared length.
    """
    typed = {f.name: _typed(F.col(f.name), f.dataType) for f in spec.schema.fields}
    rules = [F.when(F.col(CORRUPT).isNotNull(), F.lit("field_count"))]
    rules += [F.when(typed[c].isNull() & F.col(c).isNull(), F.lit(f"missing:{c}")) for c in spec.required]
    rules += [
        F.when(F.col(f.name).isNotNull() & typed[f.name].isNull(), F.lit(f"bad_value:{f.name}"))
        for f in spec.schema.fields
    ]
    rules += [
        F.when(text_length(F.col(c)) > F.lit(n), F.lit(f"too_long:{c}")) for c, n in spec.limits.items()
    ]
    reason = F.coalesce(*rules)
    return raw.select(
        *[typed[f.name].alias(f.name) for f in spec.schema.fields],
        reason.alias("reason"),
    )


def load_csv(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Typed rows of an export with ``reason`` (NULL when accepted)."""
    return type_exchange_rows(read_exchange_text(spark, spec, path), spec)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write accepted rows to a typed table; ``append`` adds to an existing table."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unknown mode {mode!r}")
    df.write.mode(mode).parquet(path)


# A CSV field: double-quoted with doubled quotes inside, or plain text without
# commas or quotes. Each match starts with the comma that precedes the field. The
# possessive quantifiers never back up, so a field of any length needs no deep stack.
_FIELD = '"(?:[^"]++|"")*+"|[^,"]*+'
_ROW = f"^(?:,(?:{_FIELD}))++$"


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line: unquoted empty -> NULL, quoted -> unescaped text.

    NULL when the line is not well-formed CSV (a stray or unbalanced quote).
    """
    framed = F.concat(F.lit(","), line)
    raw = F.regexp_extract_all(framed, F.lit(f",({_FIELD})"), 1)

    def clean(x: Column) -> Column:
        inner = x.substr(F.lit(2), F.length(x) - F.lit(2))
        return (
            F.when(x.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
            .when(x == F.lit(""), F.lit(None).cast("string"))
            .otherwise(x)
        )

    return F.when(framed.rlike(_ROW), F.transform(raw, clean))
