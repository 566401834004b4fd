"""Quality rules whose limits follow each language and source.

Fixed limits misjudge sources that are unlike the rest: a forum has more capitals than
an encyclopedia. Here each (language, source) gets its own limits from quantile sketches
of the measured shares. A sketch is a histogram of fixed bins. Histograms merge by adding,
so tasks combine them before the shuffle, a source with a third of all rows costs one per
task, and the same rows always give the same limits, however they are dealt out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.staging import staged
from pricelake.llm.text_statistics import text_counts
from pricelake.sources.tables import Tables

# Each share with the slack that is always allowed above the usual values.
SHARES = {"symbols": 0.02, "duplicate_lines": 0.4, "repeats": 0.15, "capitals": 0.1, "marks": 0.05, "stutters": 0.1}
SPREADS = 8.0  # limit: median + SPREADS * (upper quartile - median) + slack
OWN_ROWS = 10  # with so many rows, a source's own values weigh as much as those of its language
BINS = 1000  # of each share's histogram
FEWEST_WORDS = 10
MOST_REPEATED = 20  # per cent of a text's words


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


def measure(df: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """(_row, counts, shares, base_failed): ``_row`` holds the ``keep`` columns of ``df`` (all)."""
    return (
        df.select(F.struct(*(keep or df.columns)).alias("_row"), text_counts(F.col(text_col)).alias("_counts"))
        .select("_row", "_counts.*")
        .withColumns(
            {
                "symbols": _share("n_symbols", "word_chars"),
                "duplicate_lines": _share("n_dup_lines", "n_lines"),
                "repeats": _share("n_repeat_words", "n_words"),
                "capitals": _share("n_capital_words", "n_words"),
                "marks": _share("n_marks", "word_chars"),
                "stutters": _share("n_stutters", "n_words"),
                "base_failed": (F.col("n_words") < FEWEST_WORDS)
                | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")),
            }
        )
    )


def _quantiles(counts: DataFrame, by: list[str]) -> DataFrame:
    """(by, share, rows, median, upper) from the merged histograms of ``by``."""
    merged = counts.groupBy(*by, "share", "bin").agg(F.sum("n").alias("n"))
    one = Window.partitionBy(*by, "share")  # BINS rows at most
    upto, rows = F.sum("n").over(one.orderBy("bin")), F.sum("n").over(one)
    at = {q: F.min(F.when(F.col("upto") >= q * F.col("rows"), F.col("bin"))) / BINS for q in (0.5, 0.75)}
    return merged.withColumns({"upto": upto, "rows": rows}).groupBy(*by, "share").agg(
        F.max("rows").alias("rows"), at[0.5].alias("median"), at[0.75].alias("upper")
    )


def limits(measured: DataFrame, spreads: float = SPREADS, own_rows: int = OWN_ROWS) -> DataFrame:
    """(lang, source, <share>_limit...) for every pair of ``measured`` rows (lang, source, shares).

    Only rows that pass the base rules count; a pair without such rows has no limits. The
    quantiles of a pair are averaged with those of its language, which weigh as much as
    ``own_rows`` rows, and those of a language likewise with those of all rows. So limits
    move little with each row, and a new source starts with the limits of its language.
    """
    binned = F.array(*(F.struct(F.lit(s).alias("share"), F.floor(F.col(s) * BINS).alias("bin")) for s in SHARES))
    counts = measured.filter("NOT base_failed").select("lang", "source", F.explode(binned).alias("_b")).groupBy(
        "lang", "source", "_b.share", "_b.bin"
    ).agg(F.count(F.lit(1)).alias("n"))
    counts = staged(counts, "histograms")
    own, by_lang, every = _quantiles(counts, ["lang", "source"]), _quantiles(counts, ["lang"]), _quantiles(counts, [])
    names = ("rows", "median", "upper")
    by_lang = by_lang.select(F.col("lang").alias("_lang"), F.col("share").alias("_share"), *(F.col(c).alias(f"lang_{c}") for c in names))
    every = every.select(F.col("share").alias("_all_share"), *(F.col(c).alias(f"all_{c}") for c in names))  # a row for each share
    joined = own.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("share") == F.col("_share"))).join(
        F.broadcast(every), F.col("share") == F.col("_all_share")
    )

    def blended(c: str) -> Column:
        in_lang = (F.col("lang_rows") * F.col(f"lang_{c}") + own_rows * F.col(f"all_{c}")) / (F.col("lang_rows") + own_rows)
        return (F.col("rows") * F.col(c) + own_rows * in_lang) / (F.col("rows") + own_rows)

    limit = blended("median") + spreads * (blended("upper") - blended("median"))
    return joined.groupBy("lang", "source").agg(
        *(F.max(F.when(F.col("share") == s, limit + slack)).alias(f"{s}_limit") for s, slack in SHARES.items())
    )


def judge(measured: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rows of ``measure`` with their counts, shares, ``base_failed`` and ``kept``.

    A row is kept if it passes the base rules and no share is above the limit of its
    language and source. Null languages and sources are groups of their own; null and
    empty texts fail the base rules; equal rows are judged alike.
    """
    measured = staged(measured, "measured")  # read for the limits, then for the verdicts
    groups = measured.select(
        F.col(f"_row.{lang_col}").alias("lang"), F.col(f"_row.{source_col}").alias("source"), "base_failed", *SHARES
    )
    bounds = limits(groups).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col(f"_row.{lang_col}").eqNullSafe(F.col("_lang")) & F.col(f"_row.{source_col}").eqNullSafe(F.col("_source"))
    within = reduce(Column.__and__, (F.col(s) <= F.col(f"{s}_limit") for s in SHARES))
    return measured.join(bounds, same, "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True)))


def keep_good(df: DataFrame) -> DataFrame:
    """The rows of ``df`` that pass, with the columns of ``df``."""
    return judge(measure(df)).filter("kept").select("_row.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's counts and verdict."""
    docs = Tables(spark, base_dir).documents.select("doc_id", "text", "lang", "source")
    return judge(measure(docs, keep=["doc_id", "lang", "source"])).select(
        "_row.doc_id",
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", *SHARES,
    )
