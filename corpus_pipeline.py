"""A training corpus from raw documents: rules, deduplication, decontamination, encoding.

Each stage takes the session, the documents that the stage before it kept and
the folder of the input tables, and returns a DataFrame. ``run`` writes every
stage's result as Parquet and reads it again, so a lost executor never costs
more than the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import decontamination, encoding, line_dedup, near_duplicates, repetition
from staffline.llm.bpe import tokenizer_file
from staffline.session import checkpoint_root


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    return repetition.keep_good(docs)


def line_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat earlier ones, and documents of which nothing is left."""
    return line_dedup.without_repeated_lines(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.keep_one_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the packed token ids of each text and their number."""
    encoder = encoding.build_encoder(docs, "text", tokenizer_file(None, "word_bpe_49k.json"))
    encoded = docs.withColumn("token_ids", encoding.encode_column(spark, encoder, F.col("text")))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("near dedup", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("token encoding", token_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the encoded corpus."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
