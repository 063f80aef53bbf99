"""Globally shuffled shards by a two-pass external shuffle.

The first pass scatters the records over buckets by a seeded hash; a bucket is small enough for a task's memory. The
second pass shuffles each bucket in memory (Fisher-Yates) and writes it. A shard is a sequence of buckets, so its
order is random throughout although no task ever held the shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volforge.llm.tables import read, stored, unused

SHARDS = 24

#: Text bytes of a bucket; a task holds about three times that while it shuffles one.
BUCKET_BYTES = 16 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard whose seeded hash with the key is the greatest (rendezvous hashing).

    Only the key and the number of shards decide. With one more shard a key stays or moves to the new shard.
    """
    draws = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.struct(F.xxhash64(F.lit(seed), key, i).alias("draw"), i.alias("shard")))
    return F.array_max(draws)["shard"]


def write_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0, id: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES, copy: str | None = None) -> DataFrame:
    """Write the records, shuffled, into shards and return them with ``shard`` and ``slot``, their place in it from 0.

    The files lie in the shared work folder, in one subfolder per shard; a row's file and place in it are its place
    in the shard's order. Rows are told apart by id and text when they are scattered. Equal rows keep together in a
    bucket, unless a column ``copy`` numbers them: then they spread over their shard, and the column is left out. A null
    id is an id like any other. An existing column named as a new one is replaced.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot", copy)]
    row = [F.col(id), F.col(text), *([F.col(copy)] if copy else [])]
    total = docs.agg(F.sum(F.octet_length(text) + 64)).first()[0] or 0
    per_shard = max(1, -(-total // (shards * bucket_bytes)))
    # The helper columns must not meet columns of the documents.
    bucket_name, order_name, place_name = (unused(name, docs) for name in ("_bucket", "_order", "_place"))
    placed = docs.select(
        *kept,
        shard_of(F.col(id), shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), *row), F.lit(per_shard)).cast("int").alias(bucket_name),
        F.xxhash64(F.lit("order"), *row).alias(order_name),
        F.lit(0).cast("long").alias(place_name),
    )

    def shuffled(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        # Rows arrive in any order: sorting first makes the shuffle the same in every run.
        order = np.argsort(bucket.column(order_name).to_numpy(), kind="stable")
        np.random.default_rng([seed, *(x.as_py() for x in key)]).shuffle(order)
        place = bucket.schema.get_field_index(place_name)
        return bucket.take(pa.array(order)).set_column(place, place_name, pa.array(np.arange(len(order))))

    buckets = placed.groupBy("shard", bucket_name).applyInArrow(shuffled, placed.schema)
    written = stored(buckets.sortWithinPartitions("shard", bucket_name, place_name), "shards", "shard")
    sizes = written.groupBy("shard", bucket_name).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy(bucket_name)) - F.col("n")
    start = unused("_before", docs)
    starts = sizes.select("shard", bucket_name, before.alias(start))
    # One row per bucket: small enough to broadcast, so the texts are not shuffled once more.
    return written.join(F.broadcast(starts), ["shard", bucket_name]).select(*kept, "shard", (F.col(start) + F.col(place_name)).alias("slot"))


def shard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document lies in 24 shuffled shards, and where it would lie in 25."""
    written = write_shards(read(spark, tables_dir, "documents"))
    return written.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )
