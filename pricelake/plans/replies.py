"""Saved calls to the price service: the successful prefix of each run, flattening of
reply bodies into daily prices, quarantine of bad points, and the last-write-wins
load into price history.

A run is one ingest pass; its calls are numbered by ``batch_no``. The run stops at
its first failed call, so only calls before the smallest failed ``batch_no`` count,
even when later calls were fetched and succeeded. A call saved twice (same
``reply_id``) counts once. Points are ordered by run_started_at, run_id, batch_no,
item, variant and point position; per price key the last point wins, NULL prices
included.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.finishes import label_finish
from pricelake.functions.text import number
from pricelake.functions.values import epoch_to_date, to_price
from pricelake.operators.keyed import last_per_key
from pricelake.operators.merge import upsert_touched_months
from pricelake.plans.series import outliers
from pricelake.schemas import PRICE_HISTORY, PRICE_KEY
from pricelake.sources.price_store import LoadInterrupted, MonthLog, MonthPartitionedTable, append_new
from pricelake.sources.priced_pairs import PricedPairs
from pricelake.session import work_dir
from pricelake.sources.tables import Tables

# Reply body as read: every leaf as text, so numbers given as text or with many
# decimals keep their exact digits until they are cast.
BODY_SCHEMA = (
    "struct<data:array<struct<tcgplayerId:string,variants:array<struct<"
    "printing:string,condition:string,priceHistory:array<struct<t:string,p:string>>>>>>>"
)
REQUEST_SCHEMA = (
    "array<struct<tcgplayerId:string,condition:string,priceHistoryDuration:string,printing:string>>"
)
OK = 200
RUN_ORDER = ["run_started_at", "run_id", "batch_no"]
POINT_ORDER = [*RUN_ORDER, "item_pos", "variant_pos", "point_pos"]
POINT_POSITION = ["reply_id", "item_pos", "variant_pos", "point_pos"]
DEFAULT_KNOWN_AT = _dt.datetime(2025, 7, 1, tzinfo=_dt.timezone.utc)


def distinct_calls(replies: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``reply_id`` (copies saved twice are identical)."""
    cols = list(columns) if columns else replies.columns
    if "reply_id" not in cols:
        cols = ["reply_id", *cols]
    return replies.select(*cols).dropDuplicates(["reply_id"])


def run_cuts(calls: DataFrame) -> DataFrame:
    """Per run, the smallest batch_no of a failed call (runs without failures absent)."""
    return calls.filter(F.col("status") != OK).groupBy("run_id").agg(F.min("batch_no").alias("cut"))


def with_cut(calls: DataFrame) -> DataFrame:
    """Calls with their run's cut (NULL when the run never failed). The cut table
    holds one row per failing run; AQE broadcasts it when small, and splits a run
    that holds a large share of calls as a skewed partition otherwise."""
    return calls.join(run_cuts(calls), "run_id", "left")


def before_cut(rows: DataFrame, replies: DataFrame) -> DataFrame:
    """Rows (with run_id and batch_no) of calls made before their run's first failed call.

    The cut is a minimum over narrow columns, so calls saved twice don't change it.
    """
    kept = rows.join(run_cuts(replies), "run_id", "left").filter(
        F.col("cut").isNull() | (F.col("batch_no") < F.col("cut"))
    )
    return kept.select(*rows.columns)


def successful_prefix(replies: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct calls made before their run's first failed call."""
    cols = list(columns) if columns else replies.columns
    needed = list(dict.fromkeys(["reply_id", "run_id", "batch_no", "status", *cols]))
    kept = with_cut(distinct_calls(replies, needed)).filter(
        F.col("cut").isNull() | (F.col("batch_no") < F.col("cut"))
    )
    return kept.select(*needed)


def flatten_points(calls: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per data element × variant × price point of each call's body.

    Empty or missing arrays give no rows. Adds ``id_text`` and ``printing`` (as
    given), typed ``tcgplayer_id``, ``foiling``, ``condition``, ``snapshot_date``
    (UTC day), ``price`` (cents, half away from zero), ``reason`` (first rule
    broken, NULL when valid) and ``valid``.
    """
    carry = [c for c in carry if c != "reply_id"]
    parsed = calls.select("reply_id", *carry, F.from_json("body", BODY_SCHEMA).alias("_b"))
    items = parsed.select(
        "reply_id", *carry, F.posexplode("_b.data").alias("item_pos", "_item")
    )
    variants = items.select(
        "reply_id",
        *carry,
        "item_pos",
        F.col("_item.tcgplayerId").alias("id_text"),
        number(F.col("_item.tcgplayerId")).alias("tcgplayer_id"),
        F.posexplode("_item.variants").alias("variant_pos", "_v"),
    )
    points = variants.select(
        "reply_id",
        *carry,
        "item_pos",
        "variant_pos",
        "id_text",
        "tcgplayer_id",
        F.col("_v.printing").alias("printing"),
        label_finish(F.col("_v.printing")).alias("foiling"),
        F.col("_v.condition").alias("condition"),
        F.posexplode("_v.priceHistory").alias("point_pos", "_p"),
    )
    p_text = F.col("_p.p")
    typed = points.select(
        "reply_id",
        *carry,
        "item_pos",
        "variant_pos",
        "point_pos",
        "id_text",
        "printing",
        "tcgplayer_id",
        "foiling",
        "condition",
        epoch_to_date(F.col("_p.t").try_cast("double")).alias("snapshot_date"),
        to_price(p_text).alias("price"),
        p_text.isNotNull().alias("_has_p"),
    )
    reason = (
        F.when(F.col("tcgplayer_id").isNull(), "bad_id")
        .when(F.col("foiling").isNull(), "unknown_printing")
        .when(F.col("snapshot_date").isNull(), "missing_time")
        .when(F.col("_has_p") & F.col("price").isNull(), "bad_price")
    )
    return (
        typed.withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .drop("_has_p")
    )


FLAT_COLUMNS = [
    *POINT_POSITION,
    "tcgplayer_id",
    "foiling",
    "condition",
    "snapshot_date",
    "price",
    "valid",
]


def prefix_points(replies: DataFrame) -> DataFrame:
    """Flattened points of the calls kept by the successful prefix, with order columns.

    Bodies are flattened where they are read, so only points are shuffled. A call saved
    twice gives its points twice; where that matters, use ``distinct_points``.
    """
    points = flatten_points(replies, RUN_ORDER)
    return before_cut(points, replies)


def distinct_points(points: DataFrame) -> DataFrame:
    """One row per point of a call, however often the call was saved."""
    return points.dropDuplicates(POINT_POSITION)


def flatten_once(replies: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``flatten_points`` with one row per point of a call, however often the call was saved.

    Only points of calls saved several times are compared. The others, nearly all, leave the
    task that parses them. The ids of the repeated calls are few numbers beside their bodies.
    """
    saved = replies.groupBy("reply_id").agg(F.count(F.lit(1)).alias("_saved"))
    again = F.broadcast(saved.filter("_saved > 1").select(F.col("reply_id").alias("_again")))
    is_again = F.col("reply_id").eqNullSafe(F.col("_again"))
    once, repeated = (flatten_points(replies.join(again, is_again, how), carry) for how in ("left_anti", "left_semi"))
    return once.unionByName(distinct_points(repeated))


def stored_points(replies: DataFrame) -> DataFrame:
    """``prefix_points``, one row per point however often its call was saved, written once to the
    shared folder: a load reads them several times, and parsing the bodies is its longest step."""
    points = before_cut(flatten_once(replies, RUN_ORDER), replies).drop("id_text", "printing")
    path = work_dir(replies.sparkSession, "points")
    points.write.parquet(path)
    return replies.sparkSession.read.schema(points.schema).parquet(path)


def point_updates(points: DataFrame) -> DataFrame:
    """The winning valid point per price key (one row per key)."""
    valid = points.filter(F.col("valid")).select(*PRICE_KEY, "price", *POINT_ORDER)
    return last_per_key(valid, PRICE_KEY, POINT_ORDER).select(*PRICE_KEY, "price")


def reply_updates(replies: DataFrame) -> DataFrame:
    """The winning point per key, checkpointed: the upsert reads it several times
    (touched months, keys to replace, rows to add), and each read would otherwise
    parse every reply body again."""
    return point_updates(prefix_points(replies)).checkpoint()


def history_after_replies(history: DataFrame, replies: DataFrame) -> DataFrame:
    """Price history after upserting the winning points of the replies."""
    return upsert_touched_months(history.select(*PRICE_HISTORY.columns), reply_updates(replies), PRICE_KEY)


def check_points(points: DataFrame, mode: str) -> DataFrame:
    """Invalid points; in mode ``fail`` any invalid point stops the load."""
    bad = points.filter(~F.col("valid"))
    if mode == "fail" and bad.limit(1).count() > 0:
        raise ValueError("invalid price points present; nothing written (mode fail)")
    if mode not in ("fail", "skip"):
        raise ValueError(f"unknown mode {mode!r}")
    return bad


def load_replies_into(
    store: MonthPartitionedTable,
    replies: DataFrame,
    mode: str = "skip",
    months_per_commit: int | None = None,
    stop_after_commits: int | None = None,
    only_changed: bool = False,
    quarantine: str | None = None,
    changes: MonthLog | None = None,
    index: PricedPairs | None = None,
) -> list[str]:
    """Upsert the winning points of saved replies into a month-partitioned store.

    Returns the months rewritten; no valid points writes nothing. With
    ``only_changed`` months whose rows would not change are left alone. Invalid points
    are added with their reason to the table at ``quarantine``, once however often the
    same replies are loaded. ``changes`` notes the months before any is replaced,
    and ``index`` learns the pairs that get a price.
    """
    points = stored_points(replies)
    bad = check_points(points, mode)
    if quarantine:
        append_new(bad.select(*POINT_POSITION, "reason"), quarantine, POINT_POSITION)
    updates = point_updates(points).checkpoint()
    if index:
        index.add(updates)
    return store.upsert(updates, months_per_commit, stop_after_commits, only_changed, changes)


def successful_reply_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls kept per run: those made before the run's first failed call."""
    return successful_prefix(Tables(spark, base_dir).price_replies, ["reply_id", "run_id", "batch_no", "status"])


def flatten_price_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every successful saved reply flattened to one row per price point."""
    successful = Tables(spark, base_dir).price_replies.filter(
        (F.col("status") == OK) & F.col("body").isNotNull()
    )
    return flatten_once(successful).select(*FLAT_COLUMNS)


def reply_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid points of the successful prefix, with the first rule each breaks."""
    points = prefix_points(Tables(spark, base_dir).price_replies)
    return distinct_points(points.filter(~F.col("valid")).select(*POINT_POSITION, "reason"))


def load_price_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the saved replies into a copy of price history, partitioned by month (mode skip);
    invalid points go to a quarantine beside it. Returns the loaded table."""
    t = Tables(spark, base_dir)
    root = work_dir(spark, "reply-load")
    history = MonthPartitionedTable(spark, f"{root}/price_history")
    history.create(t.price_history)
    load_replies_into(history, t.price_replies, quarantine=f"{root}/quarantine")
    return history.read()


def price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshots far from their series' rolling median once the saved replies are loaded."""
    return outliers(load_price_replies(spark, base_dir))


def load_delta(history: DataFrame, replies: DataFrame) -> DataFrame:
    """What loading ``replies`` inserts into and updates in ``history``, with the call of each change.

    Points that repeat the stored price, and points that a later one overrides, are no change.
    """
    valid = prefix_points(replies).filter("valid").select(*PRICE_KEY, "price", "reply_id", *POINT_ORDER)
    won = last_per_key(valid, PRICE_KEY, POINT_ORDER).select(*PRICE_KEY, F.col("price").alias("new_price"), "reply_id")
    stored = history.select(*(F.col(c).alias(f"_{c}") for c in PRICE_KEY), F.col("price").alias("old_price"))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PRICE_KEY))
    is_new = F.col("_snapshot_date").isNull()  # never null in the table
    return (
        won.join(stored, same, "left")
        .filter(is_new | ~F.col("old_price").eqNullSafe(F.col("new_price")))
        .select(*PRICE_KEY, F.when(is_new, "insert").otherwise("update").alias("change"), "old_price", "new_price", "reply_id")
    )


def apply_delta(history: DataFrame, delta: DataFrame) -> DataFrame:
    """A copy of price history after the changes of ``load_delta``; applying them again changes nothing."""
    updates = delta.select(*PRICE_KEY, F.col("new_price").alias("price"))
    return upsert_touched_months(history.select(*PRICE_HISTORY.columns), updates, PRICE_KEY)


def price_load_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """The changes of the reply load, written to the shared folder for copies of the table to apply."""
    t = Tables(spark, base_dir)
    delta = load_delta(t.price_history, t.price_replies)
    path = work_dir(spark, "price-delta")
    delta.write.parquet(path)
    return spark.read.schema(delta.schema).parquet(path)


def price_as_known_at(
    spark: SparkSession, base_dir: str, at: _dt.datetime = DEFAULT_KNOWN_AT
) -> DataFrame:
    """Price history as it stood at ``at``: stored table plus replies saved by then."""
    t = Tables(spark, base_dir)
    cutoff = F.timestamp_micros(F.lit(round(at.timestamp() * 1_000_000)))
    return history_after_replies(t.price_history, t.price_replies.filter(F.col("saved_at") <= cutoff))


def same_day_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price keys that received several valid points, with the price that wins."""
    valid = prefix_points(Tables(spark, base_dir).price_replies).filter(F.col("valid"))
    points = distinct_points(valid.select(*PRICE_KEY, "price", *POINT_ORDER, "reply_id"))
    return (
        points.groupBy(*PRICE_KEY)
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.max_by(F.col("price"), F.struct(*POINT_ORDER)).alias("kept_price"),
        )
        .filter(F.col("points") >= 2)
    )


def request_items(calls: DataFrame) -> DataFrame:
    """Elements of each call's request array, with their 0-based position."""
    carried = [c for c in ("reply_id", "run_id", "batch_no") if c in calls.columns]
    return calls.select(
        *carried,
        F.posexplode(F.from_json("request", REQUEST_SCHEMA)).alias("item_pos", "_i"),
    ).select(
        *carried,
        "item_pos",
        F.col("_i.tcgplayerId").alias("tcgplayer_id_text"),
        F.col("_i.printing").alias("printing"),
    )


def unanswered(replies: DataFrame) -> DataFrame:
    """Requested items of kept calls without a valid point of their product and, where the
    item names one, their printing."""
    items = before_cut(request_items(replies), replies).dropDuplicates(["reply_id", "item_pos"])
    # A valid printing is one of a few labels, so the sets stay small.
    answered = (
        flatten_points(replies)
        .filter(F.col("valid"))
        .groupBy("reply_id", F.col("id_text").alias("tcgplayer_id_text"))
        .agg(F.collect_set("printing").alias("_printings"))
    )
    missing = F.col("_printings").isNull() | ~F.array_contains("_printings", F.col("printing"))
    return (
        items.join(answered, ["reply_id", "tcgplayer_id_text"], "left")
        .filter(missing)
        .select("reply_id", "item_pos", "tcgplayer_id_text", "printing")
    )


def unanswered_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested items of kept calls that got no usable price point back."""
    return unanswered(Tables(spark, base_dir).price_replies)


def runs_summary(replies: DataFrame) -> DataFrame:
    calls = distinct_calls(
        replies, ["run_id", "batch_no", "status", "fetched_at", "request"]
    ).select(
        "reply_id",
        "run_id",
        "batch_no",
        "status",
        "fetched_at",
        F.json_array_length("request").alias("_items"),
    )
    cut = F.col("cut")
    return (
        with_cut(calls)
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count(F.when(F.col("status") != OK, 1)).alias("failed"),
            F.max(cut).alias("first_failed_batch"),
            F.count(F.when(cut.isNull() | (F.col("batch_no") < cut), 1)).alias("kept"),
            F.count(F.when((F.col("status") == OK) & (F.col("batch_no") > cut), 1)).alias("discarded"),
            F.coalesce(F.sum("_items"), F.lit(0)).cast("bigint").alias("items"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def reply_runs_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ingest run: calls, failures, cut point, kept and discarded calls, items."""
    return runs_summary(Tables(spark, base_dir).price_replies)


def rerequested(replies: DataFrame) -> DataFrame:
    items = request_items(distinct_calls(replies, ["run_id", "request"]))
    return (
        items.groupBy("tcgplayer_id_text", "printing")
        .agg(
            F.countDistinct("run_id").alias("runs"),
            F.countDistinct("reply_id").alias("calls"),
        )
        .filter(F.col("runs") >= 2)
    )


def save_delays(replies: DataFrame, late_seconds: int = 86400) -> DataFrame:
    """Per run: distinct calls, the mean and largest delay between fetching and
    saving a call, and how many calls were saved more than ``late_seconds`` late."""
    calls = distinct_calls(replies, ["run_id", "fetched_at", "saved_at"])
    delay = F.unix_micros("saved_at") - F.unix_micros("fetched_at")
    seconds = (delay / F.lit(1_000_000)).alias("_delay")
    return (
        calls.select("run_id", seconds)
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.avg("_delay").alias("mean_delay_seconds"),
            F.max("_delay").alias("max_delay_seconds"),
            F.count(F.when(F.col("_delay") > late_seconds, 1)).alias("late_calls"),
        )
    )


def reply_save_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late each run's calls were saved after they were fetched."""
    return save_delays(Tables(spark, base_dir).price_replies)


def rerequested_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products requested again in two or more runs."""
    return rerequested(Tables(spark, base_dir).price_replies)


def resume_price_load(
    spark: SparkSession, base_dir: str, months_per_commit: int = 6, stop_after_commits: int = 2
) -> DataFrame:
    """Load saved replies into a month-partitioned copy of price history, stop the
    load part-way, start it again over the same saved replies, and return the
    finished table (equal to one uninterrupted load)."""
    t = Tables(spark, base_dir)
    store = MonthPartitionedTable(spark, work_dir(spark, "resume") + "/price_history")
    store.create(t.price_history)
    try:
        load_replies_into(
            store, t.price_replies, "skip", months_per_commit, stop_after_commits=stop_after_commits
        )
    except LoadInterrupted:
        pass
    load_replies_into(store, t.price_replies, "skip", months_per_commit, only_changed=True)
    return store.read()


_DISTINCT_CALLS_SQL = "calls AS (SELECT DISTINCT ON (reply_id) * FROM price_replies)"
_CUT_SQL = "cut AS (SELECT run_id, min(batch_no) AS cut FROM calls WHERE status <> 200 GROUP BY run_id)"

SUCCESSFUL_REPLY_PREFIX_SQL = f"""
WITH {_DISTINCT_CALLS_SQL}, {_CUT_SQL}
SELECT c.reply_id, c.run_id, c.batch_no, c.status FROM calls c LEFT JOIN cut USING (run_id)
WHERE cut.cut IS NULL OR c.batch_no < cut.cut
"""

REPLY_RUNS_SUMMARY_SQL = f"""
WITH {_DISTINCT_CALLS_SQL}, {_CUT_SQL}
SELECT c.run_id, count(*) AS calls, count(*) FILTER (WHERE status <> 200) AS failed,
       max(cut.cut) AS first_failed_batch,
       count(*) FILTER (WHERE cut.cut IS NULL OR batch_no < cut.cut) AS kept,
       count(*) FILTER (WHERE status = 200 AND batch_no > cut.cut) AS discarded,
       coalesce(sum(json_array_length(request)), 0) AS items,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM calls c LEFT JOIN cut USING (run_id) GROUP BY c.run_id
"""

REREQUESTED_PRODUCTS_SQL = f"""
WITH {_DISTINCT_CALLS_SQL},
i AS (SELECT reply_id, run_id, unnest(from_json(request, '[{{"tcgplayerId":"VARCHAR","printing":"VARCHAR"}}]')) AS it FROM calls)
SELECT it.tcgplayerId AS tcgplayer_id_text, it.printing AS printing,
       count(DISTINCT run_id) AS runs, count(DISTINCT reply_id) AS calls
FROM i GROUP BY ALL HAVING count(DISTINCT run_id) >= 2
"""

REPLY_SAVE_DELAYS_SQL = f"""
WITH {_DISTINCT_CALLS_SQL},
d AS (SELECT run_id, (epoch_us(saved_at) - epoch_us(fetched_at)) / 1000000.0 AS delay FROM calls)
SELECT run_id, count(*) AS calls, avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds,
       count(*) FILTER (WHERE delay > 86400) AS late_calls
FROM d GROUP BY run_id
"""
