"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is written as Parquet and read again as the next
stage's documents.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import contamination, packing, quality_rules, secret_scan, similar_documents
from sessionlens.staging import stage
from sessionlens.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed rule and the rules learned from the labels."""
    rows = stage(quality_rules.with_statistics(docs), "rule-statistics")
    statistics = rows.select("row.doc_id", *quality_rules.FEATURES)
    rules = quality_rules.learn_rules(quality_rules.labelled_statistics(statistics, read_table(spark, sf_dir, "labels")))
    return rows.where(~quality_rules.base_failed() & quality_rules.keep(rules)).select("row.*")


def _identified(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a number for each different id and text, and its column: ids can be NULL or shared by several texts."""
    number = "row_id"
    while number in map(str.lower, docs.columns):
        number += "_"
    return docs.withColumn(number, F.xxhash64("doc_id", "text")), number


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group linked by 80 % common five-word shingles: the one with the smallest id; NULL comes last."""
    rows, number = _identified(docs)
    groups = similar_documents.similar_groups(rows, key=number, size=5, percent=80).select(number, "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(number).alias("number"))
    first = rows.select(number, "doc_id").join(groups, number).groupBy("component_id").agg(F.min(order).alias("first"))
    kept = rows.join(first.select(F.col("first.number").alias(number)), number, "left_semi")
    return kept.dropDuplicates([number]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    rows, number = _identified(docs)
    found = contamination.find_contamination(rows, read_table(spark, sf_dir, "benchmark"), key=number)
    contaminated = stage(found.where(F.size("hits") > 0).select(number), "contaminated")
    return rows.join(contaminated, number, "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` counted again."""
    cleaned = secret_scan.redact(docs, secret_scan.learn_ratios(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), ["doc_id"])


STAGES = [
    ("quality rules", reject_low_quality),
    ("similar documents", drop_similar),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
