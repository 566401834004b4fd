"""Prepares a document corpus for training: filter, deduplicate, mix, tokenize.

Every stage takes the documents that the one before it kept. Between stages they are
written as Parquet, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricelake.llm.bpe import encode_and_decode
from pricelake.llm.line_dedup import drop_shared_lines
from pricelake.llm.near_duplicates import keep_one_of_each
from pricelake.llm.quality_rules import keep_good
from pricelake.llm.source_mixture import mix
from pricelake.llm.staging import staged
from pricelake.sources.tables import Tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules of their language and source."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long lines that they share with many others."""
    return drop_shared_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them: ``intact`` if the text comes back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    done = encode_and_decode(docs.select("doc_id", "lang", "source", "text"), path)
    return done.selectExpr("doc_id", "lang", "source", "input_ids", "decoded = coalesce(text, '') AS intact")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mixture", source_mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = Tables(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
