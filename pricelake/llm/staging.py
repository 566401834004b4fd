"""Intermediate tables of the corpus operators, kept in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricelake.session import prepare, work_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS = 1000  # whole texts handed to Python at once; executors keep buffers as large as the largest batch


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps read only the columns they need, and a lost executor re-reads files
    instead of repeating the work that made them.
    """
    spark = df.sparkSession
    prepare(spark)
    path = work_dir(spark, purpose)
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(min(TEXTS, int(before)) if int(before) > 0 else TEXTS))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return spark.read.schema(df.schema).parquet(path)
