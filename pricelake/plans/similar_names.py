"""Names that differ only slightly: a similarity join on trigrams.

Two names with most trigrams in common share one of the first few, if all names list their
trigrams in the same order. So each name is looked up by a few of its trigrams, the rarest
ones. Most names that meet there are told apart by a sketch of their trigrams, a few numbers
in which every trigram flips one bit: where two sketches differ, so do the names. Only the
rest are compared trigram by trigram.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.plans.catalog import typed_card_rows
from pricelake.plans.catalog_prices import name_key
from pricelake.sources.tables import Tables

SKETCH = 4  # longs that sum up the trigrams of a name
MEETING = 4096  # names of a trigram that meet the others in one task


def trigrams(name: Column) -> Column:
    """The distinct runs of three characters; a shorter name is one by itself."""
    starts = F.sequence(F.lit(1), F.length(name) - 2)
    runs = F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(3))))
    return F.when(F.length(name) < 3, F.array(name)).otherwise(runs)


def similar_pairs(names: DataFrame, percent: int = 70) -> DataFrame:
    """(name_a, name_b, shared, total, similarity) of all pairs of distinct ``name`` values whose
    trigrams agree by ``percent`` or more; null names take no part."""
    names = names.select("name").filter("name IS NOT NULL").distinct().checkpoint()
    grams = names.select("name", F.explode(trigrams(F.col("name"))).alias("gram"))
    usual = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("names"))
    bit = F.pmod(F.xxhash64("gram"), F.lit(64 * SKETCH)).cast("int")
    one = F.expr("shiftleft(1L, _bit % 64)")
    sketch = [F.bit_xor(F.when(F.floor(F.col("_bit") / 64) == i, one).otherwise(F.lit(0))).alias(f"bits{i}") for i in range(SKETCH)]
    listed = (
        grams.join(usual.hint("merge"), "gram")
        .withColumn("_bit", bit)
        .groupBy("name")
        .agg(F.array_sort(F.collect_list(F.struct("names", "gram"))).alias("grams"), *sketch)
        .withColumn("size", F.size("grams"))
        .checkpoint()
    )

    def entries(side: str, least_shared: Column) -> DataFrame:
        """Each name by its first trigrams: a similar name has ``least_shared`` of them all, so
        it has one of the others or the next."""
        first = F.slice("grams", 1, F.col("size") - least_shared.cast("int") + 1)
        found = listed.select("name", "size", *(f"bits{i}" for i in range(SKETCH)), F.posexplode(first).alias("at", "_g"))
        parts = F.ceil(F.col("_g.names") / MEETING)
        part = F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)) if side == "y" else F.pmod(F.xxhash64("name"), parts)
        renamed = [F.col(c).alias(f"{c}_{side}") for c in found.columns if c != "_g"]
        return found.select(F.col("_g.gram").alias("gram"), part.alias("part"), *renamed)

    # The name with fewer trigrams, y, shares a greater part of them.
    x = entries("x", F.expr(f"(size * {percent} + 99) div 100"))
    y = entries("y", F.expr(f"(size * {2 * percent} + {99 + percent}) div {100 + percent}"))
    both = F.col("size_x") + F.col("size_y")
    differ = sum((F.bit_count(F.col(f"bits{i}_x").bitwiseXOR(F.col(f"bits{i}_y"))) for i in range(SKETCH)), F.lit(0))
    near = (
        ((F.col("size_y") < F.col("size_x")) | ((F.col("size_y") == F.col("size_x")) & (F.col("name_y") < F.col("name_x"))))
        # Up to here no trigram was shared, so the rest must do.
        & ((100 + percent) * (F.col("size_x") - F.col("at_x")) >= percent * both)
        & ((100 + percent) * (F.col("size_y") - F.col("at_y")) >= percent * both)
        & ((100 + percent) * (both - differ) >= 2 * percent * both)
    )
    ends = F.least("name_x", "name_y").alias("name_a"), F.greatest("name_x", "name_y").alias("name_b")
    # Stored, or Spark would compare the trigrams of all that meet before it looks at ``near``.
    met = x.join(y.hint("merge"), ["gram", "part"]).filter(near).select(*ends, both.alias("both")).distinct().checkpoint()
    shared = F.size(F.array_intersect(trigrams(F.col("name_a")), trigrams(F.col("name_b"))))
    return (
        met.withColumn("shared", shared)
        .select("name_a", "name_b", "shared", (F.col("both") - F.col("shared")).alias("total"))
        .filter(100 * F.col("shared") >= percent * F.col("total"))
        .withColumn("similarity", F.col("shared") / F.col("total"))
    )


def similar_card_names(spark: SparkSession, base_dir: str, percent: int = 70) -> DataFrame:
    """Likely typos and renamed cards among the names of stored and validly delivered cards."""
    t = Tables(spark, base_dir)
    delivered = typed_card_rows(t.card_file_rows).filter(F.size("violations") == 0)
    names = t.card.select("name").unionByName(delivered.select("name")).distinct()
    return similar_pairs(names.select(name_key(F.col("name")).alias("name")), percent)
