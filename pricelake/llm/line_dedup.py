"""Removes long lines that many documents share, keeping each in one document.

Only hashes travel: lines become (hash, document, position) rows, dealt out by ranges of
hash and document, so that a line found in a third of all documents fills several tasks,
there and in the join that finds its copies.
Every shared line stays in the document with the largest id. What a document loses comes
back as a sparse bitmap: 64 positions a word, words without a dropped line left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.staging import staged
from pricelake.sources.tables import Tables

LEAST_CHARS = 40
LEAST_DOCUMENTS = 5
SPACES = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lines_of(text: Column) -> Column:
    """The lines of a text; one empty line for null and empty texts."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What counts as the same line: outer white space and the case of A-Z don't matter."""
    return F.translate(F.btrim(line, F.lit(SPACES)), CAPITALS, CAPITALS.lower())


def dropped_lines(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_chars: int = LEAST_CHARS,
    least_documents: int = LEAST_DOCUMENTS,
) -> DataFrame:
    """(id, digest, dropped): sparse bitmaps of the lines that a document loses.

    ``digest`` is the hash of the document's text, which tells rows of one id apart;
    ``dropped`` maps position div 64 to the bits of its 64 lines. Documents that lose
    nothing have no row. Rows without an id neither count nor lose lines.
    """
    keys = F.transform(lines_of(F.col(text_col)), line_key)
    hashes = F.transform(
        keys, lambda k: F.when(F.length(k) >= least_chars, F.struct(F.xxhash64(k).alias("h"), F.hash(k).alias("g")))
    )
    lines = (
        df.filter(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.posexplode(hashes).alias("at", "key"))
        .filter("key IS NOT NULL")
        .select("key.*", "id", "digest", "at")
        .repartitionByRange("h", "id")
        .withColumn("range", F.spark_partition_id())
        .sortWithinPartitions("h", "g", F.desc("id"), "at")
    )
    lines = staged(lines, "lines")
    # A document's copies of a line lie in one range, so the ranges' counts add up.
    in_range = lines.groupBy("range", "h", "g").agg(F.count_distinct("id").alias("documents"), F.max("id").alias("keeper"))
    shared = (
        in_range.groupBy("h", "g")
        .agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"), F.collect_list("range").alias("ranges"))
        .filter(F.col("documents") >= least_documents)
        .select("h", "g", "keeper", F.explode("ranges").alias("range"))
    )
    bit = F.expr("shiftleft(1L, at % 64)")
    return (
        lines.join(shared, ["range", "h", "g"])
        .filter("id < keeper")
        .groupBy("id", "digest", F.expr("at div 64").alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy("id", "digest")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def without_shared_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits: int) -> DataFrame:
    """All rows and columns of ``df`` in ``_row``, with ``kept_text``, ``n_lines`` and ``n_dropped``.

    ``limits``: ``least_chars`` and ``least_documents`` of ``dropped_lines``. Null texts
    give an empty text.
    """
    dropped = dropped_lines(df, id_col, text_col, **limits).withColumnsRenamed({"id": "_id", "digest": "_digest"})
    rows = df.select(F.struct("*").alias("_row"), F.col(id_col).alias("_of"), F.col(text_col).alias("_text"))
    joined = rows.join(dropped, (F.col("_of") == F.col("_id")) & (F.xxhash64("_text") == F.col("_digest")), "left")
    lines = lines_of(F.col("_text"))

    def stays(line: Column, at: Column) -> Column:
        bits = F.coalesce(F.try_element_at("dropped", F.floor(at / 64)), F.lit(0).cast("long"))
        return F.getbit(bits, (at % 64).cast("int")) == 0

    return joined.select(
        "_row",
        F.when(F.col("dropped").isNull(), F.coalesce("_text", F.lit("")))
        .otherwise(F.array_join(F.filter(lines, stays), "\n"))
        .alias("kept_text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(
            F.aggregate(F.map_values("dropped"), F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(bits)), F.lit(0)
        ).cast("long").alias("n_dropped"),
    )


def drop_shared_lines(df: DataFrame, **limits: int) -> DataFrame:
    """``df`` with shared lines taken out of ``text``; ``n_chars`` follows where there is one."""
    done = without_shared_lines(df, **limits).select("_row.*", F.col("kept_text").alias("_kept"))
    text = {"text": F.col("_kept")} | ({"n_chars": F.length("_kept").cast(df.schema["n_chars"].dataType)} if "n_chars" in df.columns else {})
    return done.withColumns(text).select(*df.columns)


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's line counts and the digest of what stays of its text."""
    done = without_shared_lines(Tables(spark, base_dir).documents.select("doc_id", "text"))
    return done.select("_row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
