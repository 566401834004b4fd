"""Language identification by fitting a mixture of languages to each text.

A text may quote other languages, so each one is taken as a mixture: its letter trigrams
come from several languages in unknown proportions. Expectation-maximisation finds the
proportions, and a language joins the mixture only if it raises the log likelihood by more
than a penalty that grows with the log of the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.sources.tables import Tables

UNKNOWN = "und"
GRAMS = 1 << 16  # trigrams share this many counters
PENALTY = 3.0
ROUNDS = 25
STRETCH = 1 << 18  # characters of a text turned into trigrams at once

_LETTERS: list[np.ndarray] = []


def trigrams(text: str | None) -> np.ndarray:
    """The counter of each trigram of the lower-cased text; other characters part words."""
    if not _LETTERS:
        _LETTERS.append(np.array([chr(i).isalpha() for i in range(0x110000)]))
    lowered = f" {(text or '').lower()} "
    return np.concatenate([np.empty(0, np.uint16), *(_trigrams(lowered[i : i + STRETCH + 2]) for i in range(0, len(lowered) - 2, STRETCH))])


def _trigrams(text: str) -> np.ndarray:
    """Counters of the trigrams around each letter but the first and last character."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_LETTERS[0][codes], codes, np.uint32(0))
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77) + codes[2:]
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE35)
    return (mixed >> np.uint32(16)).astype(np.uint16)[codes[1:-1] > 0]


def gram_counts(df: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, gram, n) over all texts with a language; tasks add up their rows first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                total = totals.setdefault(lang, np.zeros(GRAMS, np.int64))
                np.add(total, np.bincount(trigrams(text), minlength=GRAMS), out=total)
        for lang, total in totals.items():
            gram = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "gram": gram, "n": total[gram]})

    rows = df.filter(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counted = rows.mapInPandas(count, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class Mixture:
    """Trigram likelihoods of each language; at most GRAMS numbers a language."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        table = np.full((GRAMS, len(self.languages)), 0.1)
        place = {lang: i for i, lang in enumerate(self.languages)}
        table[counts["gram"], counts["lang"].map(place)] += counts["n"]
        self.likelihood = (table / table.sum(axis=0)).astype(np.float32)
        self.log = np.log(self.likelihood)

    def proportions(self, text: str | None) -> dict[str, float]:
        """The languages of ``text`` with their shares of its trigrams; none without letters."""
        # Each different trigram counts once with its number: no more than GRAMS rows, however long the text.
        grams, times = np.unique(trigrams(text), return_counts=True)
        if not len(grams) or not self.languages:
            return {}
        length = int(times.sum())
        totals = times @ self.log[grams].astype(np.float64)
        chosen, best = [int(np.argmax(totals))], float(totals.max())
        shares = np.ones(1)
        if len(self.languages) > 1:
            seen = self.likelihood[grams].astype(np.float64)
            cost = PENALTY * np.log(length + 1)
            while len(chosen) < len(self.languages):
                mixed = seen[:, chosen] @ shares
                # The log likelihood is concave in the shares, so its slope bounds the gain.
                gains = (times / mixed) @ seen - length
                gains[chosen] = -np.inf
                new = int(np.argmax(gains))
                if gains[new] <= cost:
                    break
                tried, value = self._fit(seen[:, [*chosen, new]], times)
                if value - best <= cost:
                    break
                chosen, shares, best = [*chosen, new], tried, value
        return {self.languages[i]: float(s) for i, s in zip(chosen, shares, strict=True)}

    @staticmethod
    def _fit(seen: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, float]:
        """Shares of the columns of ``seen`` by expectation-maximisation, and the log likelihood."""
        shares = np.full(seen.shape[1], 1 / seen.shape[1])
        for _ in range(ROUNDS):
            weighted = seen * shares
            shares = (times / weighted.sum(axis=1)) @ weighted / times.sum()
        return shares, float(times @ np.log(seen @ shares))


def language_shares(text: Column, model: Mixture, spark: SparkSession) -> Column:
    """map<string, double>: the languages of each whole text with their shares."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("map<string, double>")
    def shares(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.proportions)

    return shares(text)


def predict(df: DataFrame, model: Mixture, text_col: str = "text") -> DataFrame:
    """``df`` with ``languages`` (shares), ``lang_pred`` (the largest, ties to the first by
    name) and ``score`` (its share). Texts that are null or have no letter are ``und`` with
    score 0."""
    ranked = F.array_sort(F.transform(F.map_entries("languages"), lambda e: F.struct(-e.value, e.key)))
    return df.withColumn("languages", language_shares(F.col(text_col), model, df.sparkSession)).withColumns(
        {
            "lang_pred": F.coalesce(F.get(ranked, F.lit(0))["key"], F.lit(UNKNOWN)),
            "score": F.coalesce(-F.get(ranked, F.lit(0))["col1"], F.lit(0.0)),
        }
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, learned from the texts and tags of three quarters of the ids."""
    docs = Tables(spark, base_dir).documents
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = Mixture(gram_counts(docs.filter(~held_out).select("text", "lang")).toPandas())
    found = predict(docs.select("doc_id", "text"), model).drop("text")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.least("score", F.lit(1.0)).alias("score"), "languages")
