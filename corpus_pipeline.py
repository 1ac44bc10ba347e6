"""From raw documents to packed training sequences, in stages that each work on all the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlog.llm.mixing import repeat_documents
from pitchlog.llm.near_duplicates import drop_near_duplicates
from pitchlog.llm.packing import pack_documents
from pitchlog.llm.pii import mask_personal_data
from pitchlog.llm.quality_rules import filter_documents
from pitchlog.session import new_run_dir, temporary_tables


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base checks or the learned quality rules reject."""
    return filter_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select and repeat documents so that sources meet their target weights."""
    return repeat_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of a fixed length."""
    return pack_documents(docs, keep_ids=True, memory=60_000)


STAGES = [("quality", quality), ("deduplicate", deduplicate), ("mask", mask), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"pipeline-{name}")
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
