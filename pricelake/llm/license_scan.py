"""Finds known licences by the digest of their canonical text.

Two copies of a licence differ in case, line breaks, punctuation, spelling and the
copyright statement, notices in the words before the licence's name, and some licences name their
owner in the text. All of these are taken out before hashing, so that a licence is found with
one equi-join on digests. Looked up are the whole text of a document and each of its lines,
which finds notices and licences written on one line inside other text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.license_texts import full_texts, known_texts
from pricelake.sources.tables import Tables

YEAR = r"(?:\d{4}|<year>|\[year\]|\[yyyy\]|\{yyyy\})"
# What follows a copyright statement on its line, if a licence does.
OPENING = (
    r"\b(?:permission (?:is |to )|redistribution and use|(?:every|any)one is |this (?:\p{L}+ ){1,3}is |"
    r"(?:licensed|released|distributed|available|published|provided) under |spdx-|licen[sc]e:|"
    r"(?:the )?(?:mit|isc|bsd|\d-clause bsd|apache|zlib|boost software|mozilla public|eclipse public) licen[sc]e|"
    r"(?:gnu )?(?:lesser |affero )?general public licen[sc]e|creative commons |cc[ -]by|cc0)"
)
# A copyright statement ends where a licence opens, else at the full stop before words on a licence, else with its line.
COPYRIGHT = (
    rf"(?:copyright\s*(?:\(c\)|©)(?:\s*{YEAR})?|(?:\(c\)|©|copyright)\s*(?:\(c\)|©|copyright)?\s*{YEAR})"
    rf"(?:[^\n]*?(?={OPENING})|(?>[^\n]*?(?<!\b\p{{L}})\.\s)(?=[^\n]*licen[sc]e)|[^\n]*)|\ball rights reserved\b"
)
# Spellings with the same meaning in licences: each is replaced by the other.
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "copyright holder": "copyright owner",
    "favour": "favor",
    "organisation": "organization",
    "whilst": "while",
}
# Ways to say that what follows is the licence.
LEAD_IN = (
    r"^(?:(?:(?:this|the|these|all) (?:\p{L}+ ){1,3}?(?:is|are) )?(?:made )?"
    r"(?:licensed|released|distributed|available|published|provided) under |(?:spdx )?license (?:identifier )?(?:is )?(?=\p{L}))"
    r"(?:the terms of )?(?:the )?"
)
# Where a licence text names its owner: the words around the name.
OWNERS = (("in no event shall", "be liable"), ("software is provided by", "as is"), ("neither the name of", "nor the names of"))

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""


def _without_owner(words: Column, before: str, after: str) -> Column:
    """``words`` without what stands between ``before`` and the next ``after``, of any length."""

    def cut(part: Column, i: Column) -> Column:
        at = F.instr(part, f" {after}")
        return F.when((i > 0) & (at > 0), part.substr(at, F.length(part))).otherwise(part)

    return F.array_join(F.transform(F.split(words, before), cut), before)


def canonical(text: Column) -> Column:
    """The words of a licence text in lower case, without copyright statements and owners, in one spelling."""
    lower = F.lower(text)
    for digit in "0123":  # GPLv2+
        lower = F.replace(lower, F.lit(f"{digit}+"), F.lit(f"{digit} or later "))
    words = F.regexp_replace(F.regexp_replace(lower, COPYRIGHT, " "), r"[^\p{L}\p{N}]+", " ")
    for spelling, usual in SPELLINGS.items():
        words = F.replace(words, F.lit(spelling), F.lit(usual))
    for before, after in OWNERS:
        words = _without_owner(words, before, after)
    return F.regexp_replace(F.trim(words), LEAD_IN, "licensed under ")


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text) of the common licences: full texts and the notices that name them."""
    return spark.createDataFrame(known_texts([("MIT", MIT), ("ISC", ISC), *full_texts()]), "license string, text string")


def find_licenses(df: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, line, license) of every match; line 0 is the whole text, lines count from 1.

    ``known`` has rows of (license, text). Null and empty texts match nothing, and equal
    rows match alike. Spark sends ``known`` to all tasks if it is small and shuffles
    digests (never texts) if it isn't.
    """
    # Never null, or Spark computes it once more to filter nulls before the join.
    digest = F.coalesce(F.sha2(canonical(F.col("unit")), 256), F.lit(""))
    looked_up = (
        known.select("license", F.col("text").alias("unit"))
        .filter(canonical(F.col("unit")) != "")
        .select("license", digest.alias("digest"))
        .distinct()
    )
    units = F.concat(F.array(F.col(text_col)), F.split(text_col, "\n", -1))
    rows = df.select(F.col(id_col), F.posexplode(units).alias("line", "unit")).select(id_col, "line", digest.alias("digest"))
    return rows.join(looked_up, "digest").select(id_col, "line", "license")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence found in the documents."""
    return find_licenses(Tables(spark, base_dir).documents.select("doc_id", "text"), F.broadcast(known_licenses(spark)))
