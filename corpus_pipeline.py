"""Prepares a document corpus for training: quality, near copies, benchmark text, secrets, packing.

Each stage takes ``(spark, docs, data_dir)`` and works on what the one before kept.
All but the last return the columns of ``documents``; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.llm import decontaminate, packing, quality, queries, secret_scan, simhash
from adlens.llm.shared import stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good(docs, queries.quality_model(spark, data_dir), queries.GOOD_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontaminate.keep_uncontaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return secret_scan.redact_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret redaction", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
