"""Prepare a document collection for training: identify, deduplicate, decontaminate, mix, shard.

Each stage reads what the one before it wrote. ``run`` returns the sharded documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from volforge.llm.decontaminate import drop_contaminated
from volforge.llm.language import keep_identified
from volforge.llm.mixing import mixed_sources, repetition_rates
from volforge.llm.near_duplicates import drop_near_duplicates
from volforge.llm.sharding import write_shards
from volforge.llm.tables import read, stored


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear."""
    return keep_identified(docs)


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages that make up 5 % of their words."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that small sources gain weight; ``mix_copy`` numbers the copies."""
    return mixed_sources(docs, repetition_rates(docs))


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in shuffled shards, with their shard and place in it."""
    return write_shards(docs, copy="mix_copy")


STAGES = [
    ("language identification", identified),
    ("near-duplicate removal", deduplicated),
    ("benchmark decontamination", decontaminated),
    ("source mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
