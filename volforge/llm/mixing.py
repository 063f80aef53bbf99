"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is its source's target repetition rate. The
number follows from inverting the distribution at a point that a seeded hash of the document fixes, so a rerun, or the
recovery of a lost task, gives the same mix. Copies are then dealt out and sorted by a hash, a global shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volforge.llm.tables import read, uniform, unused

#: Sources are weighted by their document count to this power: 1 keeps the natural mix, 0 makes all sources equal.
FLATTENING = 0.5

#: Rates beyond this are drawn as a sum of equal parts, since exp(-rate) must not vanish.
PART = 16.0


def poisson_draw(rate: Column, *key: Column) -> Column:
    """The Poisson-distributed number with mean ``rate`` that the key's hash selects; 0 for a rate of 0 or null.

    It counts the values whose cumulative probability lies below the key's uniform number. Twelve standard
    deviations above the mean the tail is smaller than the number's last bit.
    """
    parts = F.ceil(rate / PART)
    mean = rate / parts

    def one(part: Column) -> Column:
        point = uniform(*key, part)
        first = F.exp(-mean)
        state = F.struct(first.alias("p"), first.alias("below"), F.lit(0).alias("n"))
        most = F.ceil(mean + 12 * F.sqrt(mean) + 12).cast("int")
        return F.aggregate(
            F.sequence(F.lit(1), most),
            state,
            lambda s, k: F.struct(
                (s["p"] * mean / k).alias("p"),
                (s["below"] + s["p"] * mean / k).alias("below"),
                (s["n"] + F.when(s["below"] <= point, 1).otherwise(0)).alias("n"),
            ),
        )["n"]

    total = F.aggregate(F.sequence(F.lit(1), parts.cast("int")), F.lit(0), lambda n, part: n + one(part))
    return F.when(rate > 0, total).otherwise(0)


def repetition_rates(docs: DataFrame, source: str = "source", weights: DataFrame | None = None, target_rows: int | None = None) -> DataFrame:
    """``mix_source`` and ``mix_rate``: how often each source's documents are repeated on average.

    ``weights`` holds ``source`` and a ``weight`` that is not negative; sources it lacks get none, and several weights of one source add up. By default a
    source weighs its document count to the power ``FLATTENING``. Rates are such that ``target_rows`` documents
    (as many as there are) come out on average. Documents without a source are one source.
    """
    counts = docs.groupBy(F.col(source).alias("mix_source")).agg(F.count("*").alias("n"))
    if weights is None:
        weighted = counts.withColumn("weight", F.pow("n", F.lit(FLATTENING)))
    else:
        given = weights.groupBy(F.col("source").alias("given")).agg(F.sum(F.col("weight").cast("double")).alias("weight"))
        weighted = counts.join(given, F.col("mix_source").eqNullSafe(F.col("given")), "left").fillna(0.0, ["weight"])
    totals = weighted.agg(F.sum("weight").alias("all_weight"), F.sum("n").alias("all_rows"))
    rows = F.col("all_rows") if target_rows is None else F.lit(target_rows)
    return weighted.join(F.broadcast(totals)).select("mix_source", F.coalesce(F.try_divide(F.col("weight") * rows, F.col("all_weight") * F.col("n")), F.lit(0.0)).alias("mix_rate"))


def mixed_sources(docs: DataFrame, rates: DataFrame, seed: int = 0, id: str = "doc_id", source: str = "source") -> DataFrame:
    """The documents repeated at their source's rate and shuffled globally, with ``mix_copy`` counted from 1.

    A document that is drawn no time is left out, which is how a source loses weight. Rows that agree in id and text
    draw the same number. An empty table stays empty.
    """
    docs = docs.drop("mix_source", "mix_rate", "mix_copy")
    text = F.col("text") if "text" in docs.columns else F.lit(None).cast("string")
    key = [F.lit(seed), F.col(id), F.xxhash64(text)]
    rated = docs.join(rates, docs[source].eqNullSafe(rates["mix_source"]), "left")
    times, place = unused("_copies", docs), unused("_order", docs)
    copies = rated.withColumn(times, poisson_draw(F.col("mix_rate"), *key)).where(F.col(times) > 0)
    repeated = copies.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col(times))))
    order = F.xxhash64(F.lit("order"), *key, F.col("mix_copy"))
    shuffled = repeated.withColumn(place, order).repartition(place).sortWithinPartitions(place)
    return shuffled.select(*[docs[c] for c in docs.columns], "mix_copy")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed with flattened source weights; every copy is a row."""
    docs = read(spark, tables_dir, "documents")
    return mixed_sources(docs, repetition_rates(docs))
