"""One function of (spark, tables_dir) per operator, over its whole table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm import collocations, decontamination, html_extraction, jaccard_join, language_id, personal_data
from lakegate.llm import piece_transducer, quality_classifier, quality_rules, secret_scan, token_counts
from lakegate.session import read_table


def _id_remainder(divisor: int):
    """Splits documents for evaluation by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    return quality_classifier.classify_quality(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), _id_remainder(5) == 0
    )


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    documents = read_table(spark, tables_dir, "documents")
    model = quality_rules.train_rules(documents, read_table(spark, tables_dir, "labels"))
    return quality_rules.judge_documents(documents, model)


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 512-token context."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    by_pattern = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(secret_scan.joined(by_pattern), 256).alias("base_sha256"),
        secret_scan.joined(F.col("secrets")).alias("spans"),
    )


def predict_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled two thirds."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = _id_remainder(3) == 1
    filters = language_id.train(documents.where(~held_out))
    return language_id.predict_language(documents, filters).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, similarity of 0.9 or more."""
    return jaccard_join.near_duplicates(read_table(spark, tables_dir, "documents"), width=3, percent=90)


def round_trip_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_transducer.encode_pieces(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path)
    return piece_transducer.decode_pieces(encoded, path).select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"),
    )


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, and the items they are from with a digest."""
    report = decontamination.contamination_report(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    return html_extraction.extract_main_text(read_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    documents = read_table(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(documents, personal_data.train(documents))
    kinds = personal_data.PATTERN_KINDS
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    by_pattern = F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(secret_scan.joined(by_pattern), 256).alias("base_sha256"),
        secret_scan.joined(F.col("found")).alias("spans"),
    )


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most."""
    return collocations.mine_phrases(read_table(spark, tables_dir, "documents"))
