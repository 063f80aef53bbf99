"""Benchmark decontamination by winnowing.

A benchmark item is contained in a document where a window of 13 of its words stands in the document, or the whole
item if it is shorter. Documents and items are fingerprinted alike: of every seven consecutive seven-word hashes the
least is kept, so any shared span of 13 words leaves a common fingerprint. Documents and benchmark are joined on
fingerprints, and each hit is extended to the 13-word windows around it, which are joined with the benchmark's windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volforge.llm.tables import read, stored
from volforge.llm.words import ALPHANUMERIC, buffers, lists, ngram_hashes, signed, word_hashes

WINDOW_WORDS = 13
GRAM_WORDS = 7

#: Size of the filter that spares the joins most fingerprints without a partner; its size never depends on the data.
FILTER_BITS = 20

SCANNED = "struct<n_words: bigint, prints: array<struct<fingerprint: bigint, first: int, windows: array<bigint>>>>"


def winnowed(words: np.ndarray) -> np.ndarray:
    """Of every 13-word window, by its first word, the least seven-word hash in it.

    Consecutive windows mostly share it: each run of equal values is one fingerprint of the text.
    """
    grams = ngram_hashes(words, GRAM_WORDS)
    size = len(words) - WINDOW_WORDS + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    return np.minimum.reduce([grams[i : i + size] for i in range(WINDOW_WORDS - GRAM_WORDS + 1)])


def scanned(words: np.ndarray, known: np.ndarray, short: dict[int, np.ndarray]) -> list[tuple[int, int, np.ndarray]]:
    """Fingerprints with the windows they stand for: (fingerprint, first window's first word, window hashes).

    Only fingerprints in the filter ``known`` are returned. Items of fewer than 13 words have no winnowed
    fingerprint; each is its own single window, sought by its length through the filters in ``short``.
    """
    mask = np.uint64(2**FILTER_BITS - 1)
    found = []
    least = winnowed(words)
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]])) if len(least) else np.zeros(0, np.int64)
    ends = np.append(starts[1:], len(least))
    hit = known[least[starts] & mask]
    if hit.any():
        windows = ngram_hashes(words, WINDOW_WORDS)
        found = [(least[start], start, windows[start:end]) for start, end in zip(starts[hit], ends[hit])]
    for length, known_short in short.items():
        grams = ngram_hashes(words, length)
        found += [(grams[start], start, grams[start : start + 1]) for start in np.flatnonzero(known_short[grams & mask])]
    return found


def as_column(rows: list[tuple[int, list[tuple[int, int, np.ndarray]]]]) -> pa.StructArray:
    prints = [found for _, found in rows]
    flat = [x for found in prints for x in found]
    inner = pa.StructArray.from_arrays(
        [
            pa.array(signed(np.array([x[0] for x in flat], np.uint64))),
            pa.array(np.array([x[1] for x in flat], np.int32)),
            lists([signed(x[2]) for x in flat], pa.int64()),
        ],
        ["fingerprint", "first", "windows"],
    )
    offsets = pa.array(np.cumsum([0, *map(len, prints)]).astype(np.int32))
    return pa.StructArray.from_arrays([pa.array([n for n, _ in rows], pa.int64()), pa.ListArray.from_arrays(offsets, inner)], ["n_words", "prints"])


def item_prints(texts: pa.Array) -> pa.Array:
    """All fingerprints and windows of benchmark items."""
    everything = np.ones(2**FILTER_BITS, bool)
    rows = []
    for raw in buffers(texts):
        words = word_hashes(raw, ALPHANUMERIC)
        short = {len(words): everything} if 0 < len(words) < WINDOW_WORDS else {}
        rows.append((len(words), scanned(words, everything, short)))
    return as_column(rows)


def contamination(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """One row per document: ``id``, ``text_key``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    ``n_hit`` counts the document's words inside any window of an item, ``item_ids`` lists those items as sorted
    strings, and ``contaminated`` marks documents with a hit where hits make up 5 % of the words or more. Null texts
    have no words. Repeated rows each get their result; ``text_key`` tells texts under one id apart.
    """
    items = stored(
        benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
        .withColumn("s", F.arrow_udf(item_prints, SCANNED)("text"))
        .select("item", "s.n_words", F.explode("s.prints").alias("p"))
        .select("item", F.least("n_words", F.lit(WINDOW_WORDS)).cast("int").alias("length"), "p.*"),
        "benchmark-prints",
    )
    prints = stored(items.select("length", "fingerprint").distinct(), "benchmark-fingerprints")
    windows = stored(
        items.select("item", "length", F.explode("windows").alias("window")).groupBy("length", "window").agg(F.array_sort(F.collect_set("item")).alias("items")),
        "benchmark-windows",
    )
    slot = F.col("fingerprint").bitwiseAND(F.lit(2**FILTER_BITS - 1))
    filters: dict[int, np.ndarray] = {WINDOW_WORDS: np.zeros(2**FILTER_BITS, bool)}
    for row in prints.select("length", slot.cast("int").alias("slot")).distinct().toLocalIterator():  # at most 13 filters
        filters.setdefault(row["length"], np.zeros(2**FILTER_BITS, bool))[row["slot"]] = True
    packed = {length: np.packbits(bits) for length, bits in filters.items()}
    ready: dict[int, np.ndarray] = {}  # unpacked once in each task

    @F.arrow_udf(SCANNED)
    def document_prints(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.update({length: np.unpackbits(bits).astype(bool) for length, bits in packed.items()})
        short = {length: bits for length, bits in ready.items() if length < WINDOW_WORDS}
        rows = []
        for raw in buffers(texts):
            words = word_hashes(raw, ALPHANUMERIC)
            rows.append((len(words), scanned(words, ready[WINDOW_WORDS], short)))
        return as_column(rows)

    scan = stored(
        docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("text_key"), document_prints(text).alias("s")).select("id", "text_key", "s.*"),
        "document-prints",
    )
    fingerprint_hits = (
        scan.where(F.size("prints") > 0)
        .select("id", "text_key", F.explode("prints").alias("p"))
        .select("id", "text_key", "p.*")
        .join(prints.select("fingerprint").distinct(), "fingerprint", "left_semi")
    )
    extended = (
        fingerprint_hits.select("id", "text_key", F.posexplode("windows").alias("i", "window"), "first")
        .select("id", "text_key", "window", (F.col("first") + F.col("i")).alias("start"))
        .join(windows, "window")
        .groupBy("id", "text_key")
        .agg(
            F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
        )
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(span["end"] - F.greatest(span["start"], done["end"]), F.lit(0))).alias("n"),
            F.greatest(span["end"], done["end"]).alias("end"),
        ),
    )["n"]
    hits = extended.select(F.col("id").alias("hit_id"), F.col("text_key").alias("hit_key"), covered.cast("long").alias("n_hit"), "item_ids")
    found = scan.join(hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return found.select(
        F.col("id").alias(id),
        "text_key",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated", "item_ids",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    bad = contamination(docs, benchmark).where("contaminated").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["_id"]) & (F.xxhash64(docs["text"]) == bad["_key"]), "left_anti")
