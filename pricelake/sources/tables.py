"""Reading stored tables (Parquet) by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.session import prepare


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).card``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        prepare(spark)
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def register_table(spark: SparkSession, spec, path: str, name: str | None = None) -> DataFrame:
    """Create a named Parquet table at ``path`` from its description when absent;
    an existing table keeps its data. Returns the table."""
    table = name or spec.name
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{table}` ({spec.ddl()}) USING parquet LOCATION '{path}'")
    return spark.table(table)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table of an operational database in ``num_partitions`` parallel range
    queries on a numeric column, instead of one single-connection scan."""
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
