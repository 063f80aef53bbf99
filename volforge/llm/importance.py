"""Draw documents so that the drawn ones resemble a target collection.

Words and pairs of words are hashed into buckets. A bucket is worth more the more often the target has it compared with
the collection, and a document weighs as much as its words are worth on average. Random noise with a Gumbel
distribution is added to the weights; the documents with the greatest sums are then a sample without replacement whose
chances follow the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volforge.llm.ranking import exact_ranks
from volforge.llm.tables import read, stored
from volforge.llm.words import ALPHANUMERIC, LOWER, word_lists

BUCKETS = 10_000

#: A-Z as a-z, and a space for every ASCII character that is neither digit nor letter.
TO_WORDS = bytes(np.where(ALPHANUMERIC, LOWER, 32).astype(np.uint8))


def feature_hashes(text: bytes) -> Iterator[np.ndarray]:
    """CRC-32 of every word and of every two words in a row, joined by a space, for a part of the text at a time."""
    last: list[int] = []
    for words in word_lists(text, TO_WORDS):
        single = list(map(crc32, words))
        second = words if last else words[1:]
        yield np.array([*single, *map(crc32, [b" " + word for word in second], last + single)], np.uint32)
        last = single[-1:]


def bucket_counts(docs: DataFrame, text: str, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0).drop_null():
                for hashes in feature_hashes(value.as_buffer().to_pybytes()):
                    total += np.bincount(hashes % buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    found = np.zeros(buckets, np.int64)
    for row in docs.select(text).mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row["bucket"]] = row["n"]
    return found


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down; each bucket counts once more."""
    all_raw, all_target = int(raw.sum()) + len(raw), int(target.sum()) + len(target)
    ratios = [(t + 1) * all_raw / ((s + 1) * all_target) for s, t in zip(raw.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def gumbel_noise(id: Column, seed: int) -> Column:
    """A thousand times a Gumbel-distributed number fixed by seed and id, rounded down."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def importance_ranks(
    docs: DataFrame, target: DataFrame, id: str = "doc_id", text: str = "text", buckets: int = BUCKETS, seed: int = 7, least_words: int = 20, percent: int = 25
) -> DataFrame:
    """One row per document: its id, ``n_features``, ``weight``, ``score`` and, if it is drawn, its ``rank`` from 1.

    ``percent`` of the documents with ``least_words`` words or more are drawn, rounded down. ``target`` needs a column
    ``text``. Null and empty texts have no features and weigh 0. Equal scores are ordered by id, null ids last; rows
    with the same id count each. Other columns are left out.
    """
    gains = bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(target, "text", buckets))

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weighed(texts: pa.Array) -> pa.Array:
        rows = np.zeros((len(texts), 3), np.int64)
        for row, value in zip(rows, texts):
            worth = n = parts = 0
            for hashes in feature_hashes(value.as_buffer().to_pybytes() if value.is_valid else b""):
                worth, n, parts = worth + int(gains[hashes % buckets].sum()), n + len(hashes), 1
            row[:] = (n + parts) // 2, n, worth // max(n, 1)
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], ["n_words", "n_features", "weight"])

    scored = docs.select(F.col(id).alias("_id"), weighed(text).alias("w")).select("_id", "w.*")
    scored = stored(scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("_id"), seed)), "importance-scores")
    long_enough = F.col("n_words") >= least_words
    ranked = exact_ranks(scored.where(long_enough), "score", "_id")
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    short = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(short).select(F.col("_id").alias(id), "n_features", "weight", "score", "rank")


def resampled(docs: DataFrame, target: DataFrame, id: str = "doc_id", **how: object) -> DataFrame:
    """The drawn documents with all their columns; rows that share the id of a drawn one come along. ``how`` is as for ``importance_ranks``."""
    drawn = importance_ranks(docs, target, id, **how).where("rank IS NOT NULL")
    return docs.join(drawn.select(id), id, "left_semi").select(*docs.columns)


def importance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, score and rank of every document when a quarter is drawn to resemble the benchmark texts."""
    return importance_ranks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
