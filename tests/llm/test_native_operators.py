"""Line dedup, source mixture and licence scan against plain Python."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from pricelake.llm.license_scan import MIT, find_licenses, known_licenses
from pricelake.llm.license_texts import full_texts
from pricelake.llm.line_dedup import document_lines, drop_shared_lines, without_shared_lines
from pricelake.llm.source_mixture import copy_numbers, mix, mixed_documents


def plain_line_dedup(rows, least_chars=40, least_documents=5):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\v\f\r").translate(lower)
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        shared = [len(key(x)) >= least_chars and len(holders[key(x)]) >= least_documents for x in lines]
        kept = [x for x, s in zip(lines, shared, strict=True) if not s or doc_id == max(holders[key(x)])]
        yield doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_shared_lines(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_lines(spark, odd).collect())) == sorted(plain_line_dedup(rows))


def test_common_line_over_several_ranges(spark):
    common = "A line so common that it fills several ranges by itself"  # made up
    rows = [(i, f"{common}\nown {i}\n{common}") for i in range(400)]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        done = without_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"))
        got = done.select("_row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256)).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert sorted(map(tuple, got)) == sorted(plain_line_dedup(rows))


def test_lines_of_odd_rows(spark):
    line = "A line that is long enough to count as shared by all"  # made up
    rows = [(i, f"own {i}\n  {line.upper() if i % 2 else line}\t\n{line}\n" + "x\n" * 70 + line) for i in range(6)]
    df = spark.createDataFrame([*rows, rows[0], (None, line), (9, None), (10, "")], "doc_id long, text string")
    df = df.withColumn("dropped", F.lit("same name"))
    got = drop_shared_lines(df)
    assert got.columns == df.columns and got.count() == 10
    with_line = {r.doc_id for r in got.filter(F.lower("text").contains(line.lower())).collect()}
    assert with_line == {5, None}
    assert drop_shared_lines(df.limit(0)).count() == 0


def test_sources_come_near_their_targets(spark, medium):
    rows = mixed_documents(spark, medium).toPandas()
    assert (rows["taken"] <= 2 * rows["size"]).all()
    sources = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "source").toPandas()
    by_source = rows.merge(sources, on="doc_id").groupby("source").agg(
        taken=("taken", "sum"), target=("target", "first"), own=("size", "sum"), largest=("size", "max")
    )
    assert ((by_source["taken"] - by_source["target"]).abs() <= by_source["largest"]).all()
    assert abs(by_source["target"].sum() - 1.5 * rows["size"].sum()) < 1
    weights = [(5, 2, 1)[i % 3] for i in range(len(by_source))]
    levels = [t / w for t, o, w in zip(by_source["target"], by_source["own"], weights, strict=True) if t < 2 * o - 1e-6]
    assert max(levels) - min(levels) < 1e-6 * max(levels)
    again = mixed_documents(spark, medium).toPandas()
    assert dict(zip(rows["doc_id"], rows["taken"])) == dict(zip(again["doc_id"], again["taken"]))


def test_mix_of_odd_rows(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (2, None, "x"), (3, "", None), (4, "d e", None), (None, "f", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit(-1))
    copies = {(r["_row"].doc_id, r.copies) for r in copy_numbers(df).collect()}
    assert {(2, 0), (3, 0)} <= copies and len(copies) == 5
    assert mix(df).columns == df.columns
    assert mix(df.limit(0)).count() == 0


def test_licenses(spark):
    texts = {
        1: "Copyright (c) 2019 Someone\n\n" + MIT.upper().replace(",", "").replace("\n", "\r\n"),
        2: "Some text\nreleased under the MIT Licence\nmore",
        3: "All about the MIT License.",
        4: None,
        5: "",
        6: "LICENSED UNDER CC-BY-NC 4.0",
    }
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("license", F.lit("same name"))
    got = {tuple(r) for r in find_licenses(df, known_licenses(spark)).collect()}
    assert got == {(1, 0, "MIT"), (2, 2, "MIT"), (6, 0, "CC-BY-NC-4.0"), (6, 1, "CC-BY-NC-4.0")}


def licenses_of(spark, texts):
    """The licences found in each whole text."""
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_licenses(df, F.broadcast(known_licenses(spark))).filter("line = 0").collect()
    return [{r.license for r in found if r.doc_id == i} for i in range(len(texts))]


def test_full_texts_of_common_licenses(spark):
    texts = dict(full_texts())
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "Unlicense"} <= set(texts)
    assert licenses_of(spark, texts.values()) == [{spdx} for spdx in texts]
    owned = texts["BSD-3-Clause"].replace("the University", "Some Company").replace("THE REGENTS", "SOME COMPANY")
    without_appendix = texts["Apache-2.0"].split("APPENDIX")[0]
    old_address = texts["GPL-2.0-only"].replace("51 Franklin Street, Fifth Floor", "59 Temple Place, Suite 330").replace("02110-1301", "02111-1307")
    got = licenses_of(spark, ["BSD 3-Clause License\n\n" + owned, without_appendix, old_address])
    assert got == [{"BSD-3-Clause"}, {"Apache-2.0"}, {"GPL-2.0-only"}]


def test_notices_in_other_words(spark):
    notices = {
        "BSD 3-Clause License": "BSD-3-Clause",
        "Apache License 2.0": "Apache-2.0",
        "This project is released under the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
        "SPDX-License-Identifier: MIT": "MIT",
        "GPLv2": "GPL-2.0-only",
        "GPLv2+": "GPL-2.0-or-later",
        "Licensed under the GNU Lesser General Public License, version 3 or later": "LGPL-3.0-or-later",
    }
    assert licenses_of(spark, notices) == [{spdx} for spdx in notices.values()]
    assert licenses_of(spark, ["MIT", "License", "This work is not licensed under the MIT License."]) == [set()] * 3


def test_licenses_on_the_line_of_a_copyright_statement(spark):
    # The owners are made up.
    one_line = " ".join(MIT.split())
    texts = [
        "(c) 2021 Acme. Licensed under the MIT License.",
        "Copyright (c) 2019 Someone " + one_line,
        "MIT License Copyright (c) 2019 J. Smith, Acme Inc. All rights reserved. " + one_line,
        "Released under the MIT License. Copyright 2020 Acme",
    ]
    assert licenses_of(spark, texts) == [{"MIT"}] * 4
    known = spark.createDataFrame([("Acme-1", "Acme Licence, first edition")], "license string, text string")
    df = spark.createDataFrame([(1, "© 2020 J. Acme. Acme Licence, first edition.")], "doc_id long, text string")
    assert {r.license for r in find_licenses(df, known).collect()} == {"Acme-1"}


def test_licenses_behind_long_copyright_lines(spark):
    # The owners are made up.
    owners = ", ".join(f"Owner {i} Ltd" for i in range(200))
    one_line = " ".join(MIT.split())
    bsd = dict(full_texts())["BSD-3-Clause"]
    texts = [
        f"Copyright (c) 2019 {owners} {one_line}",
        f"(c) 2021 {owners}. Licensed under the MIT License.",
        bsd.replace("the University", owners).replace("THE REGENTS", owners.upper()),
    ]
    assert licenses_of(spark, texts) == [{"MIT"}, {"MIT"}, {"BSD-3-Clause"}]


def test_texts_are_taken_in_small_pieces():
    import pyarrow as pa

    from pricelake.llm import near_duplicates

    batch = pa.RecordBatch.from_pydict({"text": [str(i) for i in range(1000)]})
    taken = [x["text"].to_pylist() for x in near_duplicates.pieces(iter([batch, batch]))]
    assert max(map(len, taken)) == near_duplicates.PIECE < 1000
    assert sum(taken, []) == 2 * batch["text"].to_pylist()
