"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[tuple[int, str]] = set()


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "pricelake",
    max_partition_bytes: str = "128m",
    advisory_partition_bytes: str = "128m",
) -> SparkSession:
    """Return a session configured the way the jobs expect.

    UTC session time keeps day arithmetic stable; AQE re-plans joins from runtime
    sizes, coalesces small shuffle partitions and splits skewed ones. The Spark UI
    stays off. ``checkpoint_dir`` is only applied when the cluster has not set
    ``spark.checkpoint.dir`` already.

    Sizing: scans are split at ``max_partition_bytes`` and AQE aims shuffle
    partitions at ``advisory_partition_bytes``; ``shuffle_partitions`` is the
    upper bound AQE coalesces from, so on a large cluster set it from the largest
    stage's shuffle size divided by the advisory size (a 2 TB shuffle at 128 MB
    gives about 16,000 partitions).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if checkpoint_dir and not current_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def current_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name inside the shared checkpoint folder.

    Jobs that must materialize intermediate tables (staging, stores, exports made
    by a query) write under it, so every executor sees the same files.
    """
    base = current_checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for staged data"
        )
    return f"{base.rstrip('/')}/pricelake-{purpose}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession, package_dir: str) -> None:
    """Send a Python package folder to the executors once per Spark context, as
    ``--py-files`` would (needed for the pandas UDF and the fetch function)."""
    sc = spark.sparkContext
    key = (id(sc), os.path.abspath(package_dir))
    if key in _SHIPPED:
        return
    parent = os.path.dirname(os.path.abspath(package_dir))
    name = os.path.basename(os.path.abspath(package_dir))
    archive = os.path.join(tempfile.mkdtemp(prefix=f"{name}-code-"), f"{name}.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(os.path.join(parent, name)):
            for file in files:
                if file.endswith(".py"):
                    full = os.path.join(folder, file)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def prepare(spark: SparkSession) -> None:
    """Make a local session ready for the jobs.

    On a cluster, ``spark.checkpoint.dir`` must name a shared folder and the
    package is shipped with ``--py-files``; nothing is changed there. A local
    session (``local[...]`` master, one machine) without a checkpoint folder gets a
    scratch one, and the package is shipped from this process.
    """
    if not spark.sparkContext.master.startswith("local"):
        return
    if not current_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricelake-checkpoints-"))
    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))
