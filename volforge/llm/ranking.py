"""Exact ranks of any number of rows, by parallel sorting by regular sampling.

Every task sorts its own run. Rows at regular places of the sorted runs are compared and give splitters that cut the
whole order into segments of about equal size. The runs exchange their parts of each segment, each segment is merged in
one task, and the numbers of rows in the segments before it turn places in a segment into ranks.
"""

from __future__ import annotations

import itertools
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volforge.llm.tables import stored

#: Rows of a segment at most, about, and samples taken for each segment. The driver receives the samples.
SEGMENT_ROWS = 2_000_000
SAMPLES = 32


def order_key(score: int, tie: object) -> tuple:
    """Sorts as Spark does for the greatest score first, then the smallest tie with nulls last."""
    return -score, tie is None, tie


def exact_ranks(rows: DataFrame, score: str, tie: str) -> DataFrame:
    """Every row with its ``rank`` from 1: greatest ``score`` first, equal scores by ``tie``, null ties last.

    Scores are never null. Rows equal in both columns get successive ranks in any order.
    """
    order = [F.col(score).desc(), F.col(tie).asc_nulls_last()]
    # The id holds the number of the task and, in its low 33 bits, the row's place among the task's sorted rows.
    numbered = lambda df: df.withColumn("_at", F.monotonically_increasing_id())
    task, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(2**33 - 1)

    runs = stored(numbered(rows.sortWithinPartitions(*order)), "sorted-runs")
    total = runs.count()
    segments = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // SEGMENT_ROWS))
    step = max(1, total // (segments * SAMPLES))
    # Each run starts counting at a place of its own, so that many short runs are not all sampled at their first row.
    samples = runs.where((place + F.pmod(F.xxhash64(task), F.lit(step))) % step == 0).select(score, tie).collect()
    splitters = sorted(order_key(*sample) for sample in samples)[SAMPLES::SAMPLES]

    @F.arrow_udf("int")
    def segment(scores: pa.Array, ties: pa.Array) -> pa.Array:
        return pa.array([bisect_right(splitters, order_key(*row)) for row in zip(scores.to_pylist(), ties.to_pylist())], pa.int32())

    exchanged = runs.drop("_at").repartitionById(len(splitters) + 1, segment(score, tie))
    merged = stored(numbered(exchanged.sortWithinPartitions(*order)), "merged-segments")
    sizes = merged.groupBy(task.alias("_segment")).agg(F.count("*").alias("n")).orderBy("_segment").collect()
    before = itertools.accumulate((size["n"] for size in sizes), initial=0)
    starts = rows.sparkSession.createDataFrame([(size["_segment"], n) for size, n in zip(sizes, before)], "_segment long, _before long")
    # One row per segment, a few thousand at most.
    ranked = merged.withColumn("_segment", task).join(F.broadcast(starts), "_segment")
    return ranked.select(*rows.columns, (F.col("_before") + place + 1).alias("rank"))
