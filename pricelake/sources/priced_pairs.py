"""An index of the pairs (product id, finish) that have a stored price, by month.

The worklist asks which pairs have no price yet. Read from price history, the answer costs a
scan of every month ever loaded. Here each month has a bitmap of the pairs it holds, a few
megabytes however many prices there are. A pair whose bit is set in no month has no price.
Two pairs can share a bit, so the others are looked up in price history, first in the newest
month that may hold them.

Loads add the pairs of their updates before they write prices: a load stopped in between
leaves bits too many, which the lookup corrects, and never one too few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.operators.joins import with_unknown_parts, without_pairs
from pricelake.sources.price_store import MONTH, MonthPartitionedTable

PAIR = ["tcgplayer_id", "foiling"]
BITS = 1 << 24  # bits of a month, shared by its pairs
BITMAPS = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("bucket", T.LongType()), T.StructField("bits", T.BinaryType())]
)


class PricedPairs:
    """The bitmaps at ``path``; ``bits`` stays the same for the life of an index."""

    def __init__(self, spark: SparkSession, path: str, bits: int = BITS):
        self.bits = bits
        self.table = MonthPartitionedTable(spark, path, BITMAPS, ["month", "bucket"], partition=lambda: F.col("month"))
        self.table.create()

    def _placed(self, pairs: DataFrame) -> DataFrame:
        # Hashes skip NULLs, so which parts are known goes in as well.
        bit = F.pmod(F.xxhash64(*(F.col(c).isNull() for c in PAIR), *PAIR), F.lit(self.bits))
        return pairs.withColumns({"bucket": F.bitmap_bucket_number(bit), "_at": F.bitmap_bit_position(bit)})

    def add(self, prices: DataFrame) -> list[str]:
        """Set the bits of all pairs in ``prices``; returns the months whose bitmaps changed."""
        self.table.recover()
        month = F.date_format("snapshot_date", "yyyy-MM").alias("month")
        pairs = with_unknown_parts(prices.select(month, *PAIR), *PAIR)
        new = self._placed(pairs).groupBy("month", "bucket").agg(F.bitmap_construct_agg("_at").alias("bits")).checkpoint()
        # One value per calendar month touched: bounded by the calendar, not the data.
        touched = [r.month for r in new.select("month").distinct().collect()]
        stored = self.table.read_with_month().filter(F.col(MONTH).isin(touched)).drop(MONTH)
        both = stored.withColumn("_had", F.bitmap_count("bits")).unionByName(new.withColumn("_had", F.lit(0).cast("bigint")))
        merged = both.groupBy("month", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"), F.max("_had").alias("_had")).checkpoint()
        # Bits are only ever added, so a bitmap that changed has more of them.
        changed = merged.filter(F.bitmap_count("bits") > F.col("_had")).select("month").distinct()
        months = sorted(r.month for r in changed.collect())
        self.table.replace_months(merged.drop("_had").filter(F.col("month").isin(months)), months)
        return months

    def possible_months(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with ``months``: those that may hold the pair, newest first; empty if it has no price."""
        asked = self._placed(pairs.select(*PAIR).distinct())
        byte = F.conv(F.hex(F.expr("substring(bits, cast(_at div 8 + 1 as int), 1)")), 16, 10).cast("int")
        hit = F.getbit(byte, (F.col("_at") % 8).cast("int")) == 1
        # Stored bitmaps are small files but megabytes a month once read: too much to broadcast.
        found = asked.join(self.table.read().hint("merge"), "bucket", "left").withColumn("month", F.when(hit, F.col("month")))
        months = F.sort_array(F.collect_list("month"), asc=False)  # no more than there are calendar months
        return found.groupBy(*PAIR).agg(months.alias("months"))


def _priced(asked: DataFrame, history: MonthPartitionedTable) -> DataFrame:
    """The pairs of ``asked`` (pair, month) with a price in that month; reads no other month."""
    months = [r.month for r in asked.select("month").distinct().collect()]
    stored = history.read_with_month().filter(F.col(MONTH).isin(months)).select(F.col(MONTH).alias("month"), *PAIR)
    held = with_unknown_parts(stored, *PAIR).toDF("_month", "_id", "_finish")
    same = (F.col("month") == F.col("_month")) & F.col(PAIR[0]).eqNullSafe(F.col("_id")) & F.col(PAIR[1]).eqNullSafe(F.col("_finish"))
    return asked.join(held, same, "left_semi").select(*PAIR).distinct()


def unpriced(pairs: DataFrame, index: PricedPairs, history: MonthPartitionedTable) -> DataFrame:
    """Distinct ``pairs`` that SQL ``NOT IN`` the pairs of ``history`` keeps, by way of the index."""
    asked = index.possible_months(pairs).checkpoint()
    newest = asked.filter(F.size("months") > 0).select(*PAIR, F.col("months")[0].alias("month"))
    priced = _priced(newest, history).checkpoint()
    # Of these the newest bit was another pair's.
    left = without_pairs(asked.filter(F.size("months") > 1), priced, *PAIR)
    older = left.select(*PAIR, F.explode(F.slice("months", 2, F.size("months"))).alias("month")).checkpoint()
    if not older.isEmpty():
        priced = priced.unionByName(_priced(older, history))
    return without_pairs(asked.select(*PAIR), priced, *PAIR)
