"""Counts that describe a text, for quality rules and classifiers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"  # only these part words
SYMBOLS = "#*$%&|<>"
WINDOW = 5

COUNTS = (
    "n_words",  # words, parted by SPACES
    "word_chars",  # code points in words
    "n_symbols",  # characters of SYMBOLS
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words in windows of WINDOW words that occur twice or more
    "n_lines",  # lines with a word
    "n_capital_words",  # words with capitals and no small letter
    "n_distinct_words",
    "n_digits",
    "n_marks",  # ! and ?
    "n_stops",  # . and ,
    "n_stutters",  # words that equal the word before
)


def repeated_words(codes: np.ndarray) -> int:
    """Words inside windows that occur at least twice, the first occurrence included."""
    n = len(codes)
    if n <= WINDOW:
        return 0
    mixed = np.zeros(n - WINDOW + 1, np.uint64)
    for k in range(WINDOW):
        mixed = (mixed ^ codes[k : n - WINDOW + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    _, which, times = np.unique(mixed, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    edges = np.zeros(n + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def count_text(text: str | None) -> tuple[int, ...]:
    """The counts of one text in the order of COUNTS; all 0 for null."""
    if not text:
        return (0,) * len(COUNTS)
    raw = text.encode()
    words = raw.split()  # bytes part at SPACES only, str at more characters
    lines = [x for x in raw.split(b"\n") if x.strip()]
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(raw.count, SYMBOLS.encode())),
        len(lines) - len(set(lines)),
        repeated_words(codes),
        len(lines),
        sum(map(bytes.isupper, words)),
        len(np.unique(codes)),
        sum(map(raw.count, b"0123456789")),
        raw.count(b"!") + raw.count(b"?"),
        raw.count(b".") + raw.count(b","),
        int(np.count_nonzero(codes[1:] == codes[:-1])),
    )


def text_counts(text: Column) -> Column:
    """A struct of the COUNTS (long) of each whole text."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_text(x) for x in texts], columns=list(COUNTS), dtype="int64")

    return counts(text)
