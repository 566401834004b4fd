"""Phrase mining against plain counting."""

import re
from collections import Counter, defaultdict

import pytest

from pricelake.llm import phrases
from pricelake.llm.phrases import collocations, document_phrases, frequent_phrases

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_counts(rows):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(CAPITALS)):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    return counts


def plain_collocations(rows, least=30, top=2000):
    for lang, counts in plain_counts(rows).items():
        n = sum(a for p, a in counts.items() if len(p) == 1)
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        covered = {
            q[i : i + k] for q, a in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
            if 100 * a >= 80 * counts[q[i : i + k]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n, -score


def test_stored_documents(spark, medium):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{medium}/documents.parquet").collect()]
    assert sorted(map(tuple, document_phrases(spark, medium).collect())) == sorted(plain_collocations(rows))


@pytest.mark.parametrize("sampled", [0.0, 0.3, 1.0])  # with a poor sample, further passes must find the rest
def test_any_sample_gives_the_same(spark, monkeypatch, sampled):
    monkeypatch.setattr(phrases, "CHUNK", 200)  # long texts are counted in parts
    rows = [("en", "a b a b a. B C d;" * 30), ("en", "x " * 500), (None, "tab\tnew\vline"), ("de", None), ("de", ""), ("en", "a b a b a. B C d;" * 30)]
    rows += [("en", f"rare{i} words, strange brew of tea") for i in range(9)]
    df = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS phrase", "2 AS n")
    found, totals = frequent_phrases(df, 5, sampled)
    plain = plain_counts(rows)
    assert {(r.lang, r.phrase): r.n for r in found.collect()} == {
        (lang, " ".join(p)): n for lang, counts in plain.items() for p, n in counts.items() if n >= 5
    }
    assert {r.lang: r.words for r in totals.collect()} == {
        lang: sum(n for p, n in counts.items() if len(p) == 1) for lang, counts in plain.items() if counts
    }
    assert sorted(map(tuple, collocations(df, 3, 5, sampled=sampled).collect())) == sorted(plain_collocations(rows, 5, 3))


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
