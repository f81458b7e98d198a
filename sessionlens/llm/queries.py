"""The corpus operators over a folder of tables, with the parameters used in production.

Each function takes a session and the folder that holds ``documents``, ``labels`` and ``benchmark`` as Parquet, and
returns one row per document (or per piece of one).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import collocations, contamination, language_model, nearest_vectors, packing, quality_discriminant, quality_rules, repeated_bytes, repeated_passages, secret_scan, similar_documents, token_alignment, toxicity
from sessionlens.staging import stage
from sessionlens.tables import read_table


def _part(of: int) -> Column:
    """A fixed, even split of the documents into ``of`` parts."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def _labels(spark: SparkSession, root: str, label: str) -> DataFrame:
    """One label for each document: of several, the highest."""
    return read_table(spark, root, "labels").groupBy("doc_id").agg(F.max(label).alias(label))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of high quality, learned from three quarters of the labels."""
    documents = read_table(spark, root, "documents")
    rows = stage(quality_discriminant.with_statistics(documents, ["doc_id"]), "quality-statistics")
    model = quality_discriminant.fit(rows.join(_labels(spark, root, "quality"), "doc_id").where(_part(4) != 2), "quality")
    return quality_discriminant.with_scores(rows, model).select(
        "doc_id",
        F.coalesce(_part(4) == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic, learned from three quarters of the labels."""
    documents = read_table(spark, root, "documents")
    labels = _labels(spark, root, "toxic").where(_part(4) != 2)
    machine = toxicity.train(*toxicity.training_words(documents.join(labels, "doc_id"), "toxic"))
    margins = stage(toxicity.with_margins(documents, machine, ["doc_id"]), "toxicity-margins")
    slope, offset = toxicity.calibrate(margins.join(labels, "doc_id"), "toxic")
    return toxicity.with_scores(margins, slope, offset).select(
        "doc_id",
        F.coalesce(_part(4) == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of each document: counts per fixed pattern, a digest of those spans, and all spans as text."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = secret_scan.with_secret_spans(documents, secret_scan.learn_ratios(documents))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    fixed = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "row.doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secret_scan.joined(fixed), 256).alias("base_sha256"),
        secret_scan.joined(F.col("spans")).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document, and whether the learned quality rules keep it."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    statistics = stage(
        quality_rules.with_statistics(documents).select("row.doc_id", "*").drop("row"), "rule-statistics"
    )
    rules = quality_rules.learn_rules(quality_rules.labelled_statistics(statistics, read_table(spark, root, "labels")))
    failed = quality_rules.base_failed()
    return statistics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & quality_rules.keep(rules)).alias("kept"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents' tokens in sequences of up to 4096; the tokenizer is found in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, root, "documents"), path, ["doc_id"])


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document under a trigram model of nine tenths of them, and under word counts alone."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = language_model.train(documents.where(F.coalesce(_part(10) != 0, F.lit(True))))
    return language_model.with_scores(documents, model, ["doc_id"]).select(
        "doc_id",
        F.coalesce(_part(10) == 0, F.lit(False)).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a similarity of 90 % or more of their three-word shingles."""
    return similar_documents.similar_groups(read_table(spark, root, "documents"), size=3, percent=90)


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without runs of 13 words that an earlier document has too."""
    return repeated_passages.without_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_bytes_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier in the corpus."""
    return repeated_bytes.without_repeated_bytes(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is text of the benchmark, and of how many of its items."""
    found = contamination.find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda hit: hit["item"].cast("string"))))
    return found.select("doc_id", "n_words", contamination.covered_words("hits").alias("n_hit"), items.alias("items"), F.size("near_items").alias("n_near_items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near_items",
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings with the largest inner product with each twentieth one."""
    return nearest_vectors.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers from the folder TOKENIZER_DIR meet in each document, and how common these meetings are."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align(read_table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digests = F.transform("groups", lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    blocks = stage(aligned.withColumn("groups_sha256", digests).drop("groups"), "aligned-tokens")
    return token_alignment.with_link_counts(blocks).select("doc_id", *token_alignment.COUNTS, "n_best", "count_sum", "groups_sha256")


def leading_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language that hold together most."""
    return collocations.collocations(read_table(spark, root, "documents"))
