"""From raw documents to training shards.

Each stage takes the documents that the stage before it kept, and is written as
Parquet before the next one reads it. So a stage never repeats the work of an
earlier one, and a lost executor costs only tasks of the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.decontamination import clean_documents
from postlake.llm.language_id import accepted_documents
from postlake.llm.mixing import mixed_documents
from postlake.llm.near_dedup import drop_near_duplicates
from postlake.llm.sharding import shard_documents
from postlake.llm.tables import read_corpus
from postlake.session import cut_lineage


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a supported language."""
    return accepted_documents(docs)


def one_per_near_duplicate_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return clean_documents(docs, read_corpus(spark, sf_dir, "benchmark"))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose sources, languages and topics have their target weights."""
    return mixed_documents(docs).where("sampled").select("row.*")


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and slot. Columns of these names in ``docs`` give way."""
    placed = shard_documents(docs)
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*kept, "shard", "slot")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_per_near_duplicate_class),
    ("benchmark decontamination", without_benchmark_items),
    ("mixture", mixed_to_targets),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), "pipeline")
    return docs
