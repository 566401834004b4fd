"""A month-partitioned Parquet price table with staged, resumable upserts.

Parquet has no MERGE, and a table cannot be overwritten while it is being read, so
an upsert (1) reads only the months its updates touch (partition pruning),
(2) merges them and writes the merged months to a fresh staging folder, (3) notes the
complete copy in the table's journal, then (4) replaces those months with dynamic
partition overwrite, a chunk of months at a time. Spark removes a month before it moves
the new one into place; a writer stopped in between leaves a table without that month.
So whoever writes next first finishes what the journal holds (``recover``), from the
staged copy, before it reads anything. A commit thus happens as a whole or not at all,
wherever it was stopped. One writer at a time is assumed; readers can see some months
of a commit before the others.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.operators.merge import upsert, without_keys
from pricelake.schemas import PRICE_HISTORY

MONTH = "snapshot_month"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_MONTHS = 12


class LoadInterrupted(RuntimeError):
    """Raised when a load is deliberately stopped part-way (``stop_after_commits``)."""


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created (through the Hadoop file system API)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def append_new(rows: DataFrame, path: str, key: Sequence[str]) -> None:
    """Append ``rows`` to the Parquet table at ``path``, but for keys it already holds."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        rows = without_keys(rows, spark.read.schema(rows.schema).parquet(path), key)
    rows.write.mode("append").parquet(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that is there either in full or not at all."""
    jvm = spark.sparkContext._jvm
    target, part = (jvm.org.apache.hadoop.fs.Path(x) for x in (path, f"{path}.part"))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(part, True)
    out.write(bytearray(text, "utf-8"))
    out.close()
    if not fs.rename(part, target):
        raise OSError(f"cannot write {path}")


@contextmanager
def months_written_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Writes in this context keep up to ``OPEN_MONTHS`` files open in a task.

    By default Spark keeps one open, and sorts all rows of a task by month before it writes
    the first. A task that meets more months sorts only the rows that are left.
    """
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, OPEN_MONTHS)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


class MonthLog:
    """Months that changed in one table and still have to be refreshed in another.

    Months are noted before they are replaced. If a load stops part-way, its next run finds
    the replaced months unchanged, but they are still pending here.
    """

    SCHEMA = "month string, at long, refreshed boolean"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def note(self, months: Sequence[str], refreshed: bool = False) -> None:
        """Add ``months`` as changed, or as refreshed since."""
        if months:
            rows = [(m, time.time_ns(), refreshed) for m in months]
            self.spark.createDataFrame(rows, self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def pending(self) -> list[str]:
        """Months whose last note is a change; at most one value per calendar month."""
        if not path_exists(self.spark, self.path):
            return []
        last = self.spark.read.schema(self.SCHEMA).parquet(self.path).groupBy("month").agg(F.max_by("refreshed", "at").alias("done"))
        return sorted(r["month"] for r in last.filter("NOT done").collect())


class MonthPartitionedTable:
    """A Parquet table partitioned by the month of a date column.

    ``partition`` may name another partition value (a Column over the row); the
    partition column is still called ``snapshot_month`` in storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType = PRICE_HISTORY.schema,
        key: Sequence[str] = PRICE_HISTORY.key,
        date_col: str = "snapshot_date",
        partition: Callable[[], Column] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.date_col = date_col
        self.partition = partition or (lambda: F.date_format(F.col(date_col), "yyyy-MM"))
        self.commits = 0

    def with_part(self, df: DataFrame) -> DataFrame:
        return df.select(*[f.name for f in self.schema.fields]).withColumn(MONTH, self.partition())

    def arranged(self, df: DataFrame) -> DataFrame:
        """``df`` ready to be written: rows of a month lie together, so that a month has few
        files however many tasks write; Spark splits months above its advisory size."""
        return self.with_part(df).hint("rebalance", F.col(MONTH))

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(MONTH, T.StringType())])

    def exists(self) -> bool:
        """Whether the table was created in full: a write that was cut off leaves a folder
        without a success marker and without rows."""
        if not path_exists(self.spark, self.path):
            return False
        return path_exists(self.spark, f"{self.path}/_SUCCESS") or not self.read_with_month().isEmpty()

    def create(self, initial: DataFrame | None = None) -> None:
        """Create the table when absent; an existing table keeps its data."""
        self.recover()
        if self.exists():
            return
        rows = initial if initial is not None else self.spark.createDataFrame([], self.schema)
        with months_written_side_by_side(self.spark):
            self.arranged(rows).write.mode("append").partitionBy(MONTH).parquet(self.path)

    def read_with_month(self) -> DataFrame:
        return self.spark.read.schema(self.stored_schema).parquet(self.path)

    def read(self) -> DataFrame:
        return self.read_with_month().drop(MONTH)

    @property
    def journal(self) -> str:
        """Folder of noted commits. Spark's readers skip names that begin with ``_``."""
        return f"{self.path}/_journal"

    def months(self) -> list[str]:
        """The months that hold rows; at most one value per calendar month."""
        return sorted(r[0] for r in self.read_with_month().select(MONTH).distinct().collect())

    def replace_months(
        self,
        rows: DataFrame,
        months: Sequence[str] | None = None,
        months_per_commit: int | None = None,
        stop_after_commits: int | None = None,
    ) -> None:
        """Stage ``rows`` (holding exactly the new content of ``months``, by default of the
        whole table), then replace those months in the table chunk by chunk."""
        if months is not None and not months:
            return
        self.recover()
        name = uuid.uuid4().hex
        stage = self._stage(name)
        with months_written_side_by_side(self.spark):
            self.arranged(rows).write.partitionBy(MONTH).parquet(stage)
        present = sorted(r[0] for r in self._staged(name).select(MONTH).distinct().collect())
        if months is None:
            months = {*present, *self.months()}
        note = {"present": present, "months": sorted(months)}
        write_text(self.spark, f"{self.journal}/{name}", json.dumps(note))
        self._commit(name, note, months_per_commit, stop_after_commits)
        # The note goes first: without it the staged copy is never read again.
        delete_path(self.spark, f"{self.journal}/{name}")
        delete_path(self.spark, stage)

    def _stage(self, name: str) -> str:
        return f"{self.path}/_staged-{name}"

    def _staged(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.stored_schema).parquet(self._stage(name))

    def recover(self) -> int:
        """Finish the commits that a stopped writer has left; returns their number.

        They are marked as done. Their staged copies stay, as another run made them.
        """
        if not path_exists(self.spark, self.journal):
            return 0
        files = self.spark.read.text(self.journal, wholetext=True).select("_metadata.file_name", "value")
        notes = {name: text for name, text in files.collect()}
        left = [n for n in notes if "." not in n and f"{n}.done" not in notes]
        for name in left:
            self._commit(name, json.loads(notes[name]))
            write_text(self.spark, f"{self.journal}/{name}.done", "done")
        return len(left)

    def _commit(self, name: str, note: dict, months_per_commit: int | None = None, stop_after_commits: int | None = None) -> None:
        """Replace the noted months by their staged copy; doing so again changes nothing."""
        staged = self._staged(name)
        ordered = note["months"]
        step = months_per_commit or max(1, len(ordered))
        for done, i in enumerate(range(0, len(ordered), step)):
            if stop_after_commits is not None and done >= stop_after_commits:
                raise LoadInterrupted(f"stopped after {done} of {len(ordered)} month commits")
            chunk = ordered[i : i + step]
            with months_written_side_by_side(self.spark):
                (
                    staged.filter(F.col(MONTH).isin(chunk))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy(MONTH)
                    .parquet(self.path)
                )
            self._empty(set(chunk) - set(note["present"]))
            self.commits += 1

    def _empty(self, months: set[str]) -> None:
        """Leave ``months`` without rows; dynamic overwrite only replaces partitions present in the data."""
        for month in sorted(months):
            self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(f"{self.path}/{MONTH}={month}")

    def overwrite_months(self, rows: DataFrame, months: Sequence[str] | None = None) -> None:
        """Replace ``months`` (by default those of ``rows``) in a single write, without a staged copy.

        For tables derived from others: ``rows`` (with their partition) must not read this table,
        and a writer that is stopped has to derive the same months again.
        """
        written = Observation()
        (
            rows.observe(written, F.collect_set(MONTH).alias("months"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(MONTH)
            .parquet(self.path)
        )
        self._empty(set(months or ()) - set(written.get["months"]))

    def upsert(
        self,
        updates: DataFrame,
        months_per_commit: int | None = None,
        stop_after_commits: int | None = None,
        only_changed: bool = False,
        changes: MonthLog | None = None,
    ) -> list[str]:
        """Upsert one row per key; returns the months rewritten (none for no input).

        With ``only_changed`` the updates equal to the stored rows are dropped first,
        so only months whose content changes are rewritten and a rerun is a no-op.
        ``changes`` notes the months before the first of them is replaced.
        """
        self.recover()
        names = [f.name for f in self.schema.fields]
        updates = self.with_part(updates)
        # One value per calendar month touched: bounded by the calendar, not the data.
        months = sorted(r[0] for r in updates.select(MONTH).distinct().collect())
        if not months:
            return []
        current = self.read_with_month().filter(F.col(MONTH).isin(months)).drop(MONTH)
        if only_changed:
            updates = self.with_part(without_keys(updates.drop(MONTH), current, names).checkpoint())
            months = sorted(r[0] for r in updates.select(MONTH).distinct().collect())
            if not months:
                return []
            current = current.filter(self.partition().isin(months))
        merged = upsert(current, updates.drop(MONTH), self.key)
        if changes:
            changes.note(months)
        self.replace_months(merged, months, months_per_commit, stop_after_commits)
        return months

    def replace_groups(
        self,
        groups: DataFrame,
        rows: DataFrame,
        extra_parts: Sequence[str] = (),
        parts: Sequence[str] | None = None,
    ) -> list[str]:
        """Replace every stored row of the given groups (e.g. runs or series) by ``rows``.

        ``groups`` holds the grouping columns; ``rows`` the new rows of exactly those
        groups. Only partitions holding old or new rows of the groups (plus
        ``extra_parts``) are rewritten. When the caller knows those partitions (a
        table partitioned by the group itself), ``parts`` names them and no scan is
        needed to find them. Returns the partitions rewritten.
        """
        self.recover()
        cols = groups.columns
        if parts is None:
            old = self.read_with_month().join(groups, cols, "left_semi").select(MONTH)
            new = self.with_part(rows)
            found = {r[0] for r in old.unionByName(new.select(MONTH)).distinct().collect()}
        else:
            found = set(parts)
        parts = sorted(found | set(extra_parts))
        if not parts:
            return []
        kept = self.read_with_month().filter(F.col(MONTH).isin(parts)).join(groups, cols, "left_anti")
        content = kept.drop(MONTH).unionByName(rows.select(*[f.name for f in self.schema.fields]))
        self.replace_months(content, parts)
        return parts
