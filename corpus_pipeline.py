"""From raw documents to the shards of a training set.

Each stage takes the documents that the one before kept. Run as a whole with `run(spark, folder)`, or stage by stage
with the table of one stage written before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from policyflow.llm.decontamination import clean_documents
from policyflow.llm.near_duplicates import without_near_duplicates
from policyflow.llm.quality_outliers import ordinary_documents
from policyflow.llm.sharding import with_shard
from policyflow.llm.source_mix import mix
from policyflow.session import scratch_path
from policyflow.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out junk: very short, repetitive and statistically odd documents."""
    return ordinary_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that share text with the benchmark."""
    return clean_documents(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes from each source its share of words, repeating documents where a source is short."""
    return mix(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the shard that each document goes to."""
    return with_shard(docs)


STAGES = [
    ("quality", quality),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
    ("shard", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents under `folder`; each stage's table is written to the shared checkpoint folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
