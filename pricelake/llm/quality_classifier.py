"""A sparse rule ensemble that scores text quality.

Shallow trees grown on labelled texts propose rules (every path from the root is a
conjunction of comparisons over text statistics), an L1-penalised logistic regression
keeps the few that matter, and the survivors become one Spark column expression. Scoring
is then plain column arithmetic that a reader can print and check.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.staging import staged
from pricelake.llm.text_statistics import text_counts
from pricelake.sources.tables import Tables

MOST_LABELLED = 20_000  # labelled rows used for fitting, those with the least hash of their id
TREES, DEPTH, PENALTY = 12, 3, 0.002
GOOD = 0.3  # least score of a text predicted good

STATISTICS = {
    "words": "log1p(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "marks": "n_marks / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "stops": "n_stops / greatest(n_words, 1)",
    "capitals": "n_capital_words / greatest(n_words, 1)",
    "distinct": "n_distinct_words / greatest(n_words, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "stutters": "n_stutters / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
}

Condition = tuple[str, str, float]  # statistic, "<=" or ">", threshold
Rule = tuple[Condition, ...]


def condition(c: Condition) -> Column:
    name, sign, threshold = c
    return F.col(name) <= threshold if sign == "<=" else F.col(name) > threshold


def matches(rule: Rule) -> Column:
    return reduce(Column.__and__, map(condition, rule))


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """The conjunctions on the paths of printed trees (``model.toDebugString``), inner nodes included."""
    rules, path = [], []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line):
            depth = len(found[1])
            path = [(d, c) for d, c in path if d < depth]
            path.append((depth, (names[int(found[2])], found[3], float(found[4]))))
            rules.append(tuple(c for _, c in path))
        elif "Tree " in line:
            path = []
    return list(dict.fromkeys(rules))


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability of label 1 as a column over STATISTICS."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        parts = [F.when(matches(rule), weight).otherwise(0.0) for rule, weight in self.weights]
        return 1 / (1 + F.exp(-reduce(Column.__add__, parts, F.lit(self.intercept))))


def with_statistics(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` without its text, with the STATISTICS of the whole text (null and empty: of no words)."""
    rest = [c for c in df.columns if c != text_col]
    counted = df.select(*rest, text_counts(F.col(text_col)).alias("_counts")).select(*rest, "_counts.*")
    return counted.select(*rest, *(F.expr(e).cast("double").alias(name) for name, e in STATISTICS.items()))


def fit(labelled: DataFrame, label_col: str = "label") -> RuleEnsemble:
    """Learn from rows of STATISTICS and a 0/1 label.

    Rows without a label are left out. With a single label value (or no row) there is
    nothing to tell apart; the ensemble then scores every text by that value's share.
    """
    names = list(STATISTICS)
    rows = labelled.filter(F.col(label_col).isNotNull()).select(*names, F.col(label_col).cast("double").alias("label"))
    n, good = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    prior = RuleEnsemble(math.log((good + 1) / (n - good + 1)), ())
    if good in (0, n):
        return prior
    vectors = VectorAssembler(inputCols=names, outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, subsamplingRate=0.7, seed=7)
    rules = tree_rules(forest.fit(vectors.transform(rows)).toDebugString, names)
    if not rules:
        return prior
    columns = [f"rule_{i}" for i in range(len(rules))]
    marked = rows.select("label", *(matches(r).cast("double").alias(c) for r, c in zip(rules, columns, strict=True)))
    lasso = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=60)
    model = lasso.fit(VectorAssembler(inputCols=columns, outputCol="features").transform(marked).select("label", "features"))
    weights = tuple((r, float(w)) for r, w in zip(rules, model.coefficients, strict=True) if abs(w) > 1e-6)
    return RuleEnsemble(float(model.intercept), weights)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels of four fifths of the ids."""
    tables = Tables(spark, base_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = staged(with_statistics(tables.documents.select("doc_id", "text")), "statistics")
    labelled = (
        tables.labels.filter(~held_out & F.col("quality").isNotNull())
        .select("doc_id", F.col("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MOST_LABELLED)
    )
    model = fit(staged(rows.join(F.broadcast(labelled), "doc_id"), "labelled"))  # at most MOST_LABELLED rows
    score = rows.select("doc_id", held_out.alias("held_out"), model.score().alias("score"))
    return score.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
