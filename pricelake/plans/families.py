"""Printing families for catalog deduplication: printings linked by a shared card or
a shared product id, followed transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.components import connected_components
from pricelake.sources.tables import Tables


def printing_groups(printings: DataFrame) -> DataFrame:
    """(unique_id, group_id, group_size): group_id is the least unique_id of the family.

    The graph is bipartite: printings link to card nodes and product nodes, so a
    product shared by many printings adds one edge per printing, not one per pair.
    """
    p = printings.select(
        "unique_id",
        F.concat(F.lit("p:"), F.col("unique_id")).alias("node"),
        "card_unique_id",
        "tcgplayer_id",
    )
    edges = p.filter(F.col("card_unique_id").isNotNull()).select(
        F.col("node").alias("src"), F.concat(F.lit("c:"), F.col("card_unique_id")).alias("dst")
    ).unionByName(
        p.filter(F.col("tcgplayer_id").isNotNull()).select(
            F.col("node").alias("src"),
            F.concat(F.lit("t:"), F.col("tcgplayer_id").cast("string")).alias("dst"),
        )
    )
    labels = (
        p.select("unique_id", "node")
        .join(connected_components(edges), "node", "left")
        .select("unique_id", F.coalesce(F.col("component"), F.col("node")).alias("_component"))
    )
    groups = labels.groupBy("_component").agg(
        F.min("unique_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    )
    return labels.join(groups, "_component").select("unique_id", "group_id", "group_size")


def product_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every printing with its family (connected by shared card or product id)."""
    return printing_groups(Tables(spark, base_dir).card_printing)
