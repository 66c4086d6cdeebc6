"""Prepare raw documents for model training, stage by stage.

Each stage takes all that the one before kept.  Results are written to the shared checkpoint folder and
read back, so a lost executor or a later failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netlens.llm.bpe import encode_documents
from netlens.llm.decontamination import without_benchmark
from netlens.llm.encoding import tokenizer_path
from netlens.llm.quality import of_good_quality
from netlens.llm.secret_scan import without_secrets
from netlens.llm.simhash import without_near_duplicates
from netlens.session import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or lie outside their language's perplexity band."""
    return of_good_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark question."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a placeholder; every document stays."""
    return without_secrets(docs, tokenizer_path("piece_bpe_32k.model"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return encode_documents(docs, tokenizer_path("byte_bpe_50k.json"), ["n_tokens", "ids"],
                            keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("secret removal", remove_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
