"""Text counts against a plain reading, and limits that follow the group."""

import re
from collections import Counter

from pyspark.sql import functions as F

from pricelake.llm.quality_rules import document_quality, judge, keep_good, measure
from pricelake.llm.text_statistics import COUNTS, count_text

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(inside),
    }


def test_counts_equal_a_plain_reading(spark, odd):
    texts = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").limit(150).collect()]
    # Made up for the test: odd spaces, repeats and symbols.
    texts += [None, "", " \n\t", "a\x0bb\x0cc\x1cd\x85e\xa0f", "a b c d e a b c d e", "a a a a a a", "x\nx\n x\n\n\n", "<#é>" * 9]
    for text in texts:
        counts = dict(zip(COUNTS, count_text(text), strict=True))
        expected = plain_counts(text)
        assert {k: counts[k] for k in expected} == expected


def rows_of(spark, kind, n, symbols):
    words = " ".join(f"w{{0}}x{i}" for i in range(40))
    return [(f"{kind}{i}", words.format(i) + "".join(f" #{k}" for k in range(symbols)), "en", kind) for i in range(n)]


def test_limits_follow_the_source(spark):
    rows = rows_of(spark, "plain", 150, 0) + rows_of(spark, "code", 150, 12) + [
        ("odd one", rows_of(spark, "z", 1, 12)[0][1], "en", "plain"),
        ("null source", rows_of(spark, "y", 1, 0)[0][1], None, None),
        ("null text", None, "en", "plain"),
        ("empty", "", "en", "plain"),
    ]  # made-up texts
    df = spark.createDataFrame(rows, "doc_id string, text string, lang string, source string")
    df = df.withColumn("n_words", F.lit("a column of the same name"))
    verdict = {r.doc_id: r.kept for r in judge(measure(df)).select("_row.doc_id", "kept").collect()}
    assert [k for k, kept in verdict.items() if not kept] == ["odd one", "null text", "empty"]
    assert keep_good(df).columns == df.columns
    assert keep_good(df.limit(0)).count() == 0


def test_documents_marked_good_stay(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    marked = document_quality(spark, medium).filter("not base_failed").join(labels, "doc_id")
    shares = {r.quality: r.share for r in marked.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[1] > 0.98 and shares[0] < 0.1


def test_limits_repeat_and_move_little(spark):
    # Made-up texts around one more row of a small source.
    rows = rows_of(spark, "plain", 400, 0) + rows_of(spark, "code", 99, 12)
    names = "doc_id string, text string, lang string, source string"
    verdicts = []
    for more, tasks in ((0, 1), (0, 7), (1, 3)):
        df = spark.createDataFrame(rows + rows_of(spark, "code", 100, 12)[99 : 99 + more], names).repartition(tasks)
        verdicts.append({r.doc_id: r.kept for r in judge(measure(df)).select("_row.doc_id", "kept").collect()})
    assert verdicts[0] == verdicts[1] and verdicts[0].items() <= verdicts[2].items()
