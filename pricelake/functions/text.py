"""Column expressions for delivered text: missing-value tokens, lengths, lists, words."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that delimited catalog files use for "no value" (matched exactly).
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Words accepted as booleans, compared case-insensitively after trimming spaces.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

LIST_DELIMITER = ", "


def null_tokens(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL when the whole value is a missing-value token; otherwise unchanged text."""
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def text_length(c: Column) -> Column:
    """Length in characters, trailing spaces not counted (``varchar`` semantics)."""
    return F.char_length(F.rtrim(c))


def split_list(c: Column) -> Column:
    """Split on exactly comma-space, trimming nothing; NULL stays NULL."""
    return F.split(c, LIST_DELIMITER)


def bool_word(c: Column) -> Column:
    """Boolean from a word such as ``True``/``no``/``1``; NULL when not a boolean word."""
    w = F.lower(F.trim(c))
    return F.when(w.isin(list(TRUE_WORDS)), F.lit(True)).when(
        w.isin(list(FALSE_WORDS)), F.lit(False)
    )


DECIMAL_NUMBER = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"


def number(c: Column) -> Column:
    """Double from text; NULL when the text is not a decimal number (``12d`` and ``0x1p3``
    are numbers to a cast, not to people)."""
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))
