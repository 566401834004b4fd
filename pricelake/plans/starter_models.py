"""The two starter models of the transformation project and their declared checks.

The first model is a table of two literal rows, 1 and an untyped NULL, in a
nullable integer column; the second is a view of the first keeping ``id = 1``.
Each declares ``unique`` and ``not_null`` on ``id``. These are fixed inputs, so
they are library functions with tests rather than queries over the data tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.quality import check_not_null, check_unique


def first_model(spark: SparkSession) -> DataFrame:
    one = spark.range(1).select(F.lit(1).cast("int").alias("id"))
    nothing = spark.range(1).select(F.lit(None).cast("int").alias("id"))
    return one.unionByName(nothing)


def second_model(first: DataFrame) -> DataFrame:
    return first.filter(F.col("id") == 1)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a query result as a view of the session (rebuilt when read)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def model_checks(spark: SparkSession) -> dict[tuple[str, str], int]:
    """Violations of each declared check: {(model, check): rows}."""
    first = first_model(spark)
    second = publish_view(second_model(first), "second_model")
    out = {}
    for model, df in (("first", first), ("second", second)):
        out[(model, "unique")] = check_unique(df, "id").count()
        out[(model, "not_null")] = check_not_null(df, ["id"]).count()
    return out
