"""Held-out accuracy of the language and quality models, and their odd rows."""

import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from pricelake.llm import language_mixture
from pricelake.llm.language_mixture import GRAMS, Mixture, document_languages, gram_counts, predict, trigrams
from pricelake.llm.quality_classifier import STATISTICS, document_scores, fit, tree_rules, with_statistics


def test_languages_of_held_out_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, medium).join(docs, "doc_id").filter("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_mixed_text_gets_both_languages(spark):
    # Made-up languages with their own letters.
    rng = np.random.default_rng(3)
    text = lambda letters, n: " ".join("".join(rng.choice(list(letters), 5)) for _ in range(n))
    train = spark.createDataFrame([("x", text("abcdef", 500)), ("y", text("uvwxyz", 500))], "lang string, text string")
    model = Mixture(gram_counts(train).toPandas())
    rows = [(1, text("abcdef", 60) + " " + text("uvwxyz", 40)), (2, text("ABCDEF", 30)), (3, None), (4, ""), (5, "12 !?")]
    got = {r.id: r for r in predict(spark.createDataFrame(rows, "id int, text string"), model).collect()}
    assert got[1].lang_pred == "x" and abs(got[1].languages["y"] - 0.4) < 0.05
    assert list(got[2].languages) == ["x"]
    assert [(got[i].lang_pred, got[i].score) for i in (3, 4, 5)] == [("und", 0.0)] * 3
    assert predict(spark.createDataFrame([(1, "abc")], "id int, text string"), Mixture(gram_counts(train.limit(0)).toPandas())).first().lang_pred == "und"


def plain_trigrams(text):
    """Runs of letters with one blank around them, cut into threes."""
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    return [f" {w} "[i : i + 3] for w in words for i in range(len(w))]


def test_trigrams_of_stretches_equal_plain_ones(monkeypatch):
    text = "One two3three, ÉTÉ été  x\n\u4e2d\u6587\u5b57 one"
    want = plain_trigrams(text)
    found = trigrams(text)
    number = dict(zip(want, found.tolist(), strict=True))
    assert [number[g] for g in want] == found.tolist()
    for length in (1, 2, 7):
        monkeypatch.setattr(language_mixture, "STRETCH", length)
        assert trigrams(text).tolist() == found.tolist()
    assert not len(trigrams(None)) and not len(trigrams("")) and not len(trigrams("1 2"))


def test_memory_of_a_very_long_text():
    # Made-up languages: random words over their own letters.
    rng = np.random.default_rng(7)
    names = [f"l{i}" for i in range(12)]
    counts = pd.DataFrame([(name, int(g), 5) for name in names for g in rng.choice(GRAMS, 3000)], columns=["lang", "gram", "n"])
    model = Mixture(counts.groupby(["lang", "gram"], as_index=False)["n"].sum())
    text = " ".join("".join(w) for w in rng.choice(list("etaoinshrdlucm"), (100_000, 9))) * 10
    tracemalloc.start()
    found = model.proportions(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert abs(sum(found.values()) - 1) < 1e-6 and peak < 12 * len(text)


def test_quality_of_held_out_documents(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", "quality")
    found = document_scores(spark, medium).join(labels, "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
    assert document_scores(spark, medium).filter("score is null or score < 0 or score > 1").isEmpty()


def test_rules_of_a_printed_tree():
    printed = """Model
  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 1 <= -1.0E-4)
      Predict: 0.0
     Else (feature 1 > -1.0E-4)
      Predict: 1.0
    Else (feature 0 > 0.5)
     Predict: 1.0
"""
    low = ("a", "<=", 0.5)
    assert tree_rules(printed, ["a", "b"]) == [(low,), (low, ("b", "<=", -1e-4)), (low, ("b", ">", -1e-4)), (("a", ">", 0.5),)]


def test_a_single_label_scores_all_alike(spark):
    rows = with_statistics(spark.createDataFrame([(1, "a b"), (1, None), (None, "c")], "label int, text string"))
    assert set(STATISTICS) <= set(rows.columns)
    model = fit(rows)
    assert {round(r.s, 3) for r in rows.select(model.score().alias("s")).collect()} == {0.75}
