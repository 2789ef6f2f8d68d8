"""A training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before kept and returns a table with
the same columns; the last one adds the piece ids a model trains on. ``run``
writes every stage's result as Parquet in the shared checkpoint folder and reads
it back, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm import decontamination, jaccard_join, piece_transducer, quality_rules, secret_scan
from lakegate.session import bound_text_batches, read_table, run_folder


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep; the model learns from the labelled documents."""
    bound_text_batches(spark)
    model = quality_rules.train_rules(docs, read_table(spark, tables_dir, "labels"))
    return quality_rules.kept_documents(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    bound_text_batches(spark)
    groups = jaccard_join.near_duplicates(docs)
    others = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    redacted = secret_scan.redact_column(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their piece ids."""
    return piece_transducer.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{place}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
