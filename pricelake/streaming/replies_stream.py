"""Continuous loading of saved replies with Structured Streaming.

Replies land as files (in saved_at order, in any number of micro-batches). A call
that lands late can cut calls that were already loaded, and two runs can write
the same price key, so a micro-batch cannot simply be appended. Each micro-batch
(``foreachBatch``):

1. parses its bodies once and stores their points, invalid ones in a quarantine, and
   the first failed call of each run. Each epoch has its own folders, so that a retried
   epoch rewrites the same files (the stream's checkpoint records which files were read);
2. finds the months in which points arrived, or were cut off by a failed call;
3. rebuilds the price history of those months from the stored base history and all
   points before their run's cut, the last point per key winning. One shuffle and one
   sort give the history and each price's predecessor in its month;
4. derives the price moves: inside those months from the predecessors, between months
   from an index of the first and last priced row per series and month. Both come from one
   scan of the rebuilt history, which keeps only the rows that they need.

Every table is derived from the stored points, never from itself. So an epoch that fails
half-way finds and rebuilds the same months when it is retried. After all files have
arrived the tables equal the batch load over the whole reply table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricelake.plans.replies import POINT_ORDER, POINT_POSITION, RUN_ORDER, distinct_points, flatten_points, run_cuts, runs_summary
from pricelake.plans.series import is_move, month_edges, moves_from_pairs
from pricelake.schemas import PRICE_HISTORY, SERIES_KEY
from pricelake.sources.price_store import MONTH, MonthPartitionedTable, path_exists, write_text

REPLY_SCHEMA = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("run_started_at", T.TimestampType()),
        T.StructField("batch_no", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("request", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
REPLY_COLUMNS = [f.name for f in REPLY_SCHEMA.fields]
POINT_SCHEMA = T.StructType(
    PRICE_HISTORY.schema.fields
    + [
        T.StructField("run_started_at", T.TimestampType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_no", T.LongType()),
        T.StructField("item_pos", T.IntegerType()),
        T.StructField("variant_pos", T.IntegerType()),
        T.StructField("point_pos", T.IntegerType()),
        T.StructField("reply_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField(MONTH, T.StringType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [f for f in POINT_SCHEMA.fields if f.name in ("run_id", "batch_no", *POINT_POSITION, "reason")]
)
CUT_SCHEMA = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("cut", T.LongType())])
# A stored price with the priced row before it in its series and month, and whether it is the
# first or last priced row there.
LINKED_SCHEMA = T.StructType(
    PRICE_HISTORY.schema.fields
    + [
        T.StructField("prev_date", T.DateType()),
        T.StructField("prev_price", T.DecimalType(10, 2)),
        T.StructField("is_edge", T.BooleanType()),
    ]
)
MOVES_SCHEMA = T.StructType(
    [
        T.StructField("tcgplayer_id", T.DoubleType()),
        T.StructField("foiling", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("prev_date", T.DateType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("prev_price", T.DecimalType(10, 2)),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("change", T.DoubleType()),
    ]
)
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("calls", T.LongType()),
        T.StructField("failed", T.LongType()),
        T.StructField("first_failed_batch", T.LongType()),
        T.StructField("kept", T.LongType()),
        T.StructField("discarded", T.LongType()),
        T.StructField("items", T.LongType()),
        T.StructField("first_fetched_at", T.TimestampType()),
        T.StructField("last_fetched_at", T.TimestampType()),
    ]
)
EDGES_SCHEMA = T.StructType(
    [
        T.StructField("tcgplayer_id", T.DoubleType()),
        T.StructField("foiling", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("first_price", T.DecimalType(10, 2)),
        T.StructField("last_date", T.DateType()),
        T.StructField("last_price", T.DecimalType(10, 2)),
    ]
)
RUN_BUCKETS = 64
SHARES = 32  # a month's series are dealt over up to this many tasks, each writing one file of it
BETWEEN = "between"  # the partition of moves from one month to a later one


def _run_bucket(buckets: int = RUN_BUCKETS):
    return lambda: F.pmod(F.col("run_id"), F.lit(buckets)).cast("string")


def reply_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Saved reply rows as a stream of Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(REPLY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


class ReplyLog:
    """Reply rows received so far, one folder per epoch (a retry rewrites it), each
    split into run buckets so a micro-batch reads back only the buckets of the runs
    it touches."""

    def __init__(self, spark: SparkSession, root: str, run_buckets: int = RUN_BUCKETS):
        self.spark = spark
        self.path = f"{root}/log"
        self.run_buckets = run_buckets

    def append(self, batch: DataFrame, epoch: int) -> list[int]:
        rows = batch.select(*REPLY_COLUMNS).withColumn(
            "run_bucket", F.pmod(F.col("run_id"), F.lit(self.run_buckets))
        )
        rows.write.mode("overwrite").partitionBy("run_bucket").parquet(f"{self.path}/epoch={epoch}")
        # At most run_buckets values.
        return [r[0] for r in rows.select("run_bucket").distinct().collect()]

    def epoch(self, epoch: int) -> DataFrame:
        """The rows received in one epoch, read back from the log."""
        folder = f"{self.path}/epoch={epoch}"
        schema = T.StructType(REPLY_SCHEMA.fields + [T.StructField("run_bucket", T.IntegerType())])
        return self.spark.read.schema(schema).option("basePath", folder).parquet(folder).select(*REPLY_COLUMNS)

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        schema = T.StructType(
            REPLY_SCHEMA.fields
            + [T.StructField("epoch", T.LongType()), T.StructField("run_bucket", T.IntegerType())]
        )
        log = self.spark.read.schema(schema).option("basePath", self.path).parquet(self.path)
        if buckets is not None:
            log = log.filter(F.col("run_bucket").isin(buckets))
        return log.select(*REPLY_COLUMNS)


class EpochTable:
    """Rows added by each epoch, in a folder of its own that a retried epoch rewrites."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, rows: DataFrame, epoch: int) -> None:
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/epoch={epoch}")

    def create(self) -> None:
        self.write(self.spark.createDataFrame([], self.schema), -1)

    def read(self) -> DataFrame:
        """All rows, with their ``epoch``."""
        schema = T.StructType([*self.schema.fields, T.StructField("epoch", T.LongType())])
        return self.spark.read.schema(schema).parquet(self.path)


class ReplyLoadState:
    """Tables kept by the continuous reply load under ``root``."""

    def __init__(self, spark: SparkSession, root: str, base_history: DataFrame, threshold: float = 0.2):
        self.spark = spark
        self.root = root
        self.base = base_history.select(*PRICE_HISTORY.columns)
        self.threshold = threshold
        self.points = EpochTable(spark, f"{root}/points", POINT_SCHEMA)
        self.quarantine = EpochTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
        self.cuts = EpochTable(spark, f"{root}/cuts", CUT_SCHEMA)
        # The stored history before any reply, partitioned by month so a micro-batch
        # reads back only the months it rebuilds (a retracted point restores it).
        self.base_months = MonthPartitionedTable(spark, f"{root}/base")
        self.history = MonthPartitionedTable(spark, f"{root}/history")
        # The same files, with the predecessors that the price history leaves out.
        self.linked = MonthPartitionedTable(spark, f"{root}/history", LINKED_SCHEMA)
        self.moves = MonthPartitionedTable(
            spark, f"{root}/moves", MOVES_SCHEMA, SERIES_KEY + ["snapshot_date"]
        )
        # First and last priced snapshot per series and month: gives the moves between
        # months without reading the price history.
        self.edges = MonthPartitionedTable(
            spark, f"{root}/edges", EDGES_SCHEMA, SERIES_KEY + ["first_date"], date_col="first_date"
        )

    def create(self) -> None:
        """Create the state tables when absent (a restart keeps them)."""
        created = f"{self.root}/created"
        if path_exists(self.spark, created):
            return
        self.base_months.create(self.base)
        for table in (self.points, self.quarantine, self.cuts):
            table.create()
        self._rebuild()
        write_text(self.spark, created, "created")

    def apply(self, batch: DataFrame, epoch: int) -> None:
        self.cuts.write(run_cuts(batch), epoch)
        points = flatten_points(batch, RUN_ORDER).withColumn(MONTH, F.date_format("snapshot_date", "yyyy-MM"))
        self.points.write(points, epoch)
        added = self.points.read().filter(F.col("epoch") == epoch)
        read = Observation()
        added = added.observe(read, F.collect_set(F.when(F.col("reason").isNull(), F.col(MONTH))).alias("months"))
        self.quarantine.write(added.filter("reason IS NOT NULL"), epoch)
        # One value per calendar month.
        months = sorted({*read.get["months"], *self._lost_months(epoch)})
        if months:
            self._rebuild(months)

    def _lost_months(self, epoch: int) -> list[str]:
        """Months with points of earlier epochs that failed calls of this one cut off."""
        cuts = self.cuts.read()
        earlier = cuts.filter(F.col("epoch") < epoch).groupBy("run_id").agg(F.min("cut").alias("_before"))
        fallen = (
            cuts.filter(F.col("epoch") == epoch)
            .join(earlier, "run_id", "left")
            .filter("_before IS NULL OR cut < _before")
            .select("run_id", "cut")
        )
        earlier_points = self.points.read().filter((F.col("epoch") < epoch) & F.col("reason").isNull())
        lost = earlier_points.join(fallen, "run_id").filter("batch_no >= cut")
        return [r[0] for r in lost.select(MONTH).distinct().collect()]

    def _before_cut(self, points: DataFrame) -> DataFrame:
        """Points of calls made before their run's first failed call, as far as calls have arrived."""
        cuts = self.cuts.read().groupBy("run_id").agg(F.min("cut").alias("cut"))
        return points.join(cuts, "run_id", "left").filter("cut IS NULL OR batch_no < cut").select(*points.columns)

    def _rebuild(self, months: list[str] | None = None) -> None:
        """Derive history, edges and moves of ``months`` (by default of all) from base and points."""

        def chosen(df: DataFrame) -> DataFrame:
            return df if months is None else df.filter(F.col(MONTH).isin(months))

        valid = self.points.read().filter("reason IS NULL").select(*PRICE_HISTORY.columns, *POINT_ORDER, MONTH)
        loaded = self._before_cut(chosen(valid))
        self.linked.overwrite_months(_linked(chosen(self.base_months.read_with_month()), loaded), months)

        # Few rows of a month are at its edges or sharp moves; on disk, they take no memory from tasks.
        needed = chosen(self.linked.read_with_month()).filter(F.col("is_edge") | is_move(self.threshold))
        needed = needed.persist(StorageLevel.DISK_ONLY)
        try:
            self._rebuild_moves(needed, months)
        finally:
            needed.unpersist()

    def _rebuild_moves(self, needed: DataFrame, months: list[str] | None) -> None:
        """Derive edges and moves from the rows of ``months`` that are either."""
        self.edges.overwrite_months(self.edges.arranged(month_edges(needed.filter("is_edge"))), months)
        inside = moves_from_pairs(needed.filter("prev_date IS NOT NULL AND price IS NOT NULL"), self.threshold)
        by_date = Window.partitionBy(*SERIES_KEY).orderBy("first_date")
        steps = self.edges.read().select(
            *SERIES_KEY,
            F.lag("last_date").over(by_date).alias("prev_date"),
            F.col("first_date").alias("snapshot_date"),
            F.lag("last_price").over(by_date).alias("prev_price"),
            F.col("first_price").alias("price"),
        )
        between = moves_from_pairs(steps, self.threshold).withColumn(MONTH, F.lit(BETWEEN))
        columns = [*MOVES_SCHEMA.names, MONTH]
        moves = inside.select(*columns).unionByName(between.select(*columns)).hint("rebalance", F.col(MONTH))
        self.moves.overwrite_months(moves, months and [*months, BETWEEN])

    def invalid_points(self) -> DataFrame:
        found = distinct_points(self._before_cut(self.quarantine.read()))
        return found.select(*POINT_POSITION, "reason")


def _linked(base: DataFrame, points: DataFrame) -> DataFrame:
    """Stored prices after the upsert of ``points``, each with the priced row before it in its month.

    Rows of a month's series come to one task, sorted once for both steps.
    """
    rows = base.withColumn("_loaded", F.lit(False)).unionByName(points.withColumn("_loaded", F.lit(True)), True)
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(*SERIES_KEY), F.lit(SHARES))).repartition(MONTH, "_share")
    series = [MONTH, "_share", *SERIES_KEY]
    latest_first = [F.desc(c) for c in ("_loaded", *POINT_ORDER, "price")]
    of_key = Window.partitionBy(*series, "snapshot_date").orderBy(*latest_first).rowsBetween(Window.unboundedPreceding, 0)
    ranked = dealt.withColumns({"_nth": F.count(F.lit(1)).over(of_key), "_replaced": F.first("_loaded").over(of_key)})
    won = ranked.filter("_nth = 1 OR NOT _replaced")
    by_date = Window.partitionBy(*series).orderBy("snapshot_date")
    priced_row = F.when(F.col("price").isNotNull(), F.struct("snapshot_date", "price"))
    near = {
        "_first": F.first(F.when(F.col("price").isNotNull(), F.col("snapshot_date")), True).over(by_date.rowsBetween(Window.unboundedPreceding, 0)),
        "_prev": F.last(priced_row, True).over(by_date.rowsBetween(Window.unboundedPreceding, -1)),
        "_next": F.expr("lead(price) IGNORE NULLS").over(by_date),
    }
    at_end = (F.col("snapshot_date") == F.col("_first")) | F.col("_next").isNull()
    return won.withColumns(near).select(
        *PRICE_HISTORY.columns,
        F.col("_prev.snapshot_date").alias("prev_date"),
        F.col("_prev.price").alias("prev_price"),
        (F.col("price").isNotNull() & at_end).alias("is_edge"),
        MONTH,
    )


class RunMonitorState:
    """Per-run call summary kept by the continuous run monitor under ``root``."""

    def __init__(self, spark: SparkSession, root: str, run_buckets: int = RUN_BUCKETS):
        self.spark = spark
        self.log = ReplyLog(spark, root, run_buckets)
        self.summary = MonthPartitionedTable(
            spark, f"{root}/summary", SUMMARY_SCHEMA, ["run_id"], partition=_run_bucket(run_buckets)
        )

    def create(self) -> None:
        self.summary.create()

    def apply(self, batch: DataFrame, epoch: int) -> None:
        buckets = self.log.append(batch, epoch)
        touched = self.log.epoch(epoch).select("run_id").distinct()
        calls = self.log.read(buckets).join(touched, "run_id", "left_semi")
        self.summary.replace_groups(
            touched, runs_summary(calls).select(*SUMMARY_SCHEMA.names), parts=[str(b) for b in buckets]
        )


def _start(stream: DataFrame, state, checkpoint: str, available_now: bool) -> StreamingQuery:
    state.create()
    writer = stream.writeStream.foreachBatch(lambda df, epoch: state.apply(df, epoch)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_reply_load(
    stream: DataFrame,
    state: ReplyLoadState,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the continuous reply load (price history, moves and quarantine)."""
    return _start(stream, state, checkpoint, available_now)


def start_run_monitor(
    stream: DataFrame, state: RunMonitorState, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Start the continuous per-run summary of the reply log."""
    return _start(stream, state, checkpoint, available_now)

