"""Mixes sources to target weights by pivotal rounding of copy numbers.

A source that should contribute 1.3 times its words takes each document once and three
tenths of them twice. Which ones is settled by pairs: two documents with fractional
chances pass words to each other, in a direction drawn at random so that no chance changes
on average, until one of them is surely in or out. The other goes on to the next pair. The
expected words of the pair stay exactly the same, so a source misses its target by less
than one document. Small groups settle their documents in parallel; each sends one
undecided document up a tree, and the root rounds the last one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.staging import staged
from pricelake.sources.tables import Tables

WEIGHTS = (5, 2, 1)  # of the sources in order, repeating
SHARE = 1.5  # of all words that the mix takes
MOST_COPIES = 2
GROUP = 48  # documents settled by one fold, on average


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Targets share ``SHARE`` of all words by weight; a target that would pass MOST_COPIES
    times its source stops there and the rest is shared out again. With the sources in
    order of the level at which they fill up, the common level follows from running sums.
    The windows run over one row for each source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = totals.withColumn("weight", F.get(F.array(*map(F.lit, WEIGHTS)), place % len(WEIGHTS))).withColumn(
        "full", MOST_COPIES * F.col("source_size") / F.col("weight")
    )
    in_order = Window.orderBy("full", F.asc_nulls_last("source"))
    everywhere = Window.partitionBy()
    before = F.coalesce(F.sum("source_size").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(in_order.rowsBetween(0, Window.unboundedFollowing))
    level = (SHARE * F.sum("source_size").over(everywhere) - MOST_COPIES * before) / open_weight
    levels = weighted.withColumn("level", level)
    common = F.min(F.when(F.col("level") <= F.col("full"), F.struct("full", "level"))).over(everywhere)["level"]
    target = F.least(MOST_COPIES * F.col("source_size"), common * F.col("weight")).cast("double")
    return levels.select("source", "source_size", target.alias("target"))


def _chance(*of: Column) -> Column:
    """A number in [0, 1) that depends only on ``of``, so reruns agree."""
    return F.pmod(F.xxhash64(F.lit("mix"), *of), F.lit(1 << 30)) / (1 << 30)


def _settle(held: Column, new: Column) -> Column:
    """Pass words between the undecided document of ``held`` and ``new`` until one is decided."""
    one = held["open"]
    rise = F.least((1 - one["p"]) * one["size"], new["p"] * new["size"])
    fall = F.least(one["p"] * one["size"], (1 - new["p"]) * new["size"])
    rises = _chance(one["id"], new["id"]) * (rise + fall) < fall
    moved = F.when(rises, rise).otherwise(-fall)
    decided = F.when(rises, (1 - one["p"]) * one["size"] <= rise).otherwise(one["p"] * one["size"] <= fall)

    def kept(doc: Column, p: Column) -> Column:
        return F.struct(doc["size"].alias("size"), doc["id"].alias("id"), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)).alias("p"))

    def done(doc: Column, taken: Column) -> Column:
        return F.array(F.struct(doc["id"].alias("id"), taken.cast("int").alias("more")))

    return F.struct(
        F.when(decided, kept(new, new["p"] - moved / new["size"])).otherwise(kept(one, one["p"] + moved / one["size"])).alias("open"),
        F.concat(held["done"], F.when(decided, done(one, rises)).otherwise(done(new, ~rises))).alias("done"),
    )


def pivotal_rounding(items: DataFrame) -> DataFrame:
    """(id, more): 0 or 1 for each row of (source, id, size, p) with 0 < p < 1 and 0 < size."""
    items = items.select("source", "id", F.col("size").cast("double"), "p")
    counts = items.groupBy(F.col("source").alias("_source")).agg(F.count(F.lit(1)).alias("n"))
    left = counts.agg(F.max("n")).first()[0] or 0
    level = items.join(counts, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "place", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / GROUP))
    )
    nothing = F.array().cast(f"array<struct<id: {items.schema['id'].dataType.simpleString()}, more: int>>")
    # The largest first, so that a small document is left over.
    ordered = F.sort_array(F.collect_list(F.struct("size", "id", "p")), asc=False)
    start = F.struct(F.get("docs", F.lit(0)).alias("open"), nothing.alias("done"))
    folded = F.aggregate(F.slice("docs", F.lit(2), F.size("docs")), start, _settle)
    decided = []
    while True:
        groups = level.groupBy("source", "place").agg(ordered.alias("docs"))
        level = staged(groups.select("source", "place", folded.alias("s")), "pairs")
        decided.append(level.select(F.explode("s.done").alias("d")).select("d.*"))
        left = -(-left // GROUP)
        if left <= 1:
            break
        level = level.select("source", "s.open.*", F.floor(F.col("place") / GROUP).alias("place"))
    last = level.select("s.open.id", (F.col("s.open.p") >= 0.5).cast("int").alias("more"))
    return reduce(DataFrame.unionByName, decided, last)


def copy_numbers(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``df``'s rows in ``_row`` with size, source_size, target and ``copies`` (0 to 2).

    Size is the number of words. Documents without words are taken 0 times, a null source
    is a source of its own, and rows that are equal in id, source and size are taken alike.
    """
    words = F.coalesce(F.regexp_count(text_col, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
    rows = df.select(F.struct("*").alias("_row"), F.struct(F.col(source_col).alias("source"), F.col(id_col).alias("id"), words.alias("size")).alias("doc"))
    sizes = staged(rows.groupBy("doc").agg((F.count(F.lit(1)) * F.col("doc.size")).alias("size")), "sizes")
    targets = staged(source_targets(sizes.select("doc.source", "size")), "targets").withColumnRenamed("source", "_source")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = sizes.join(targets, F.col("doc.source").eqNullSafe(F.col("_source"))).select(
        "doc", "size", "source_size", "target", ratio.alias("ratio"), (ratio - F.floor(ratio)).alias("p")
    )
    more = pivotal_rounding(
        wanted.filter("size > 0 AND p > 0").select("doc.source", F.col("doc").alias("id"), "size", "p")
    ).withColumnRenamed("id", "doc")
    copies = F.when(F.col("size") > 0, F.floor("ratio") + F.coalesce("more", F.lit(0))).otherwise(0).cast("int")
    taken = wanted.join(more, "doc", "left").select("doc", "source_size", "target", copies.alias("copies"))
    return rows.join(taken, "doc").select("_row", "doc.size", "source_size", "target", "copies")


def mix(df: DataFrame) -> DataFrame:
    """``df`` with every row as often as the mix takes it."""
    repeated = copy_numbers(df).select("_row", F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("_copy"))
    return repeated.select("_row.*")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = Tables(spark, base_dir).documents.select("doc_id", "text", "source")
    rows = copy_numbers(docs)
    return rows.select("_row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
