"""Reading delivered catalog files: headed, tab-separated text, columns kept by name.

Files may order their columns differently and carry extra columns; a mapped header
that is missing is an error. Quoted fields may hold tabs, newlines and doubled
quotes, so records are parsed with ``multiLine`` (each file is then read by one
task; parallelism comes from many files). Every value is read as text; typing and
missing-value tokens are handled by the catalog jobs. The result has the file-row
layout: ``file_name``, ``line_no`` (2 = first data record) and one text column per
mapped header.

The files are read once: every record becomes an array of fields, the first record
of each file is that file's header, and each mapped column is taken from the
position its header has in that file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.schemas import TableSpec

TSV_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def read_catalog_files(
    spark: SparkSession, paths: Sequence[str] | str, spec: TableSpec
) -> DataFrame:
    """Delivered files of one entity in the file-row layout (all text).

    Files are told apart by their full path; ``file_name`` is the last part of it.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    # No record is wider than the widest line; a first pass over the text finds it.
    widest = spark.read.text(paths).agg(F.max(F.size(F.split("value", "\t")))).first()[0]
    max_columns = max(widest or 0, len(spec.headers))
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(max_columns)])
    records = spark.read.schema(schema).options(**TSV_OPTIONS).csv(paths).select(
        F.col("_metadata.file_path").alias("_path"),
        F.monotonically_increasing_id().alias("_i"),
        F.array(*[F.col(f"_c{i}") for i in range(max_columns)]).alias("_fields"),
    )
    # Records of one file are read in order by a single task, so the generated id
    # increases along the file; record 1 is the header line.
    numbered = records.withColumn(
        "_n", F.row_number().over(Window.partitionBy("_path").orderBy("_i"))
    )
    headers = numbered.filter(F.col("_n") == 1).select(
        "_path",
        *[
            F.array_position(F.col("_fields"), F.lit(h)).cast("int").alias(f"_p{j}")
            for j, h in enumerate(spec.headers)
        ],
    )
    # One row per file: check that every mapped header is present.
    missing = headers.filter(
        F.array_contains(F.array(*[F.col(f"_p{j}") for j in range(len(spec.headers))]), 0)
    ).select("_path").limit(5).collect()
    if missing:
        raise ValueError(
            f"catalog files {[r[0] for r in missing]} lack mapped columns of {list(spec.headers)}"
        )
    rows = numbered.filter(F.col("_n") > 1).join(headers, "_path")
    return rows.select(
        F.element_at(F.split("_path", "/"), -1).alias("file_name"),
        F.col("_n").cast("bigint").alias("line_no"),
        *[
            F.element_at(F.col("_fields"), F.col(f"_p{j}")).alias(name)
            for j, name in enumerate(spec.headers.values())
        ],
    )
