"""Near-duplicate documents by banded MinHash with odd sketches.

Every text becomes the set of its five-word shingles. MinHash values cut into bands propose candidate pairs; an odd
sketch, the parity bitmap of the same MinHash values, estimates each candidate's similarity from the number of
differing bits; what may reach the threshold is confirmed on the full sets. Connected documents form a group. A second
sketch, of the whole set, is sharper for all but very long texts; where it is full it decides nothing.

Large groups never become all their pairs. First every document is compared with one partner only, the smallest
document it shares most bands with. Buckets whose documents are then all connected are finished. In the others each
document is compared with the likeliest partner outside its group, which joins most groups that belong together. Last,
all that still lie in different groups are compared, and one sure partner in a group stands for the whole group. Where
the full sets refute such a partner, the document is compared with all others of that group that it shares a band with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volforge.llm.components import smallest_reachable
from volforge.llm.ranking import exact_ranks
from volforge.llm.tables import read, stored
from volforge.llm.words import NOT_SPACE, buffers, lists, mixed, ngram_hashes, signed, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

#: 36 bands of 5 values: a pair at similarity 0.75 shares no band once in 17,000 times, one at 0.8 once in 1.6 million.
BANDS, BAND_VALUES = 36, 5
SKETCH_BITS = 1024

#: Share of a whole-set sketch that must be free for it to decide: eight standard deviations of a full sketch's noise.
LEAST_FREE = 8 / SKETCH_BITS**0.5

#: Four standard errors of a similarity estimated from 180 MinHash values near 0.75.
ESTIMATE_ERROR = 0.14

#: Documents of one bucket compared in one piece. Larger buckets are cut into pieces that meet in different tasks.
PIECE = 4096

_random = np.random.default_rng(7)
FACTORS = _random.integers(1, 2**32, BANDS * BAND_VALUES, dtype=np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 2**32, BANDS * BAND_VALUES, dtype=np.uint32)

SIGNATURE = "struct<n_shingles: bigint, set_low: bigint, set_high: bigint, bands: array<bigint>, sketch: array<bigint>>"


def shingle_set(raw: np.ndarray) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a text of fewer words is one shingle, one without words has none."""
    words = word_hashes(raw, NOT_SPACE)
    return np.unique(ngram_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set that is not empty."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(FACTORS), 2**32 - 1, np.uint32)
    for i in range(0, len(values), 1024):
        np.minimum(least, (values[i : i + 1024, None] * FACTORS + SHIFTS).min(axis=0), out=least)
    return least


def sketched(least: np.ndarray) -> np.ndarray:
    """Parity bitmaps (odd sketches) of rows of MinHash values, as 64-bit words."""
    salted = mixed(least.astype(np.uint64) + (np.arange(least.shape[1], dtype=np.uint64) << np.uint64(32)))
    bits = np.zeros((len(least), SKETCH_BITS), np.uint8)
    np.bitwise_xor.at(bits, (np.arange(len(least))[:, None], (salted % np.uint64(SKETCH_BITS)).astype(np.int64)), 1)
    return np.packbits(bits, axis=1).view(np.uint64)


def estimated_similarity(differing_bits: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the number of differing bits of two odd sketches."""
    share = np.minimum(2 * differing_bits / SKETCH_BITS, 0.999)
    return 1 + SKETCH_BITS / (4 * len(FACTORS)) * np.log1p(-share)


def set_sketch(shingles: np.ndarray) -> np.ndarray:
    """The odd sketch of a whole set."""
    return np.packbits((np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)).view(np.uint64)


def set_similarity(differing_bits: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard similarity, and four standard errors of it, from two whole-set sketches and the sum of the sets' sizes."""
    left = 1 - np.minimum(2 * differing_bits / SKETCH_BITS, 0.98)
    apart = -SKETCH_BITS / 2 * np.log(left)
    spread = np.sqrt(np.maximum(SKETCH_BITS / 4 * (1 - left**2) - apart * left**2, 1)) / left
    similarity = (sizes - apart) / (sizes + apart)
    error = 4 * spread * 2 * sizes / (sizes + apart) ** 2
    return similarity, np.where(left > LEAST_FREE, error, 1.0)


def signatures(texts: pa.Array) -> pa.Array:
    sets = [shingle_set(raw) for raw in buffers(texts)]
    filled = [i for i, x in enumerate(sets) if len(x)]
    bands = [np.zeros(0, np.int64)] * len(sets)
    sketches = list(bands)
    if filled:
        least = np.stack([minhashes(sets[i]) for i in filled])
        places = np.arange(BANDS, dtype=np.uint64) + np.uint64(1)
        keys = np.stack([signed(mixed(ngram_hashes(row.astype(np.uint64), BAND_VALUES)[::BAND_VALUES] + places)) for row in least])
        drawn = sketched(least).view(np.int64)
        for k, i in enumerate(filled):
            bands[i], sketches[i] = keys[k], np.concatenate([drawn[k], signed(set_sketch(sets[i]))])
    total = lambda xs: signed(np.array([x.sum(dtype=np.uint64) for x in xs], np.uint64))
    return pa.StructArray.from_arrays(
        [
            pa.array([len(x) for x in sets], pa.int64()),
            pa.array(total(sets), pa.int64()),
            pa.array(total([mixed(x + np.uint64(1)) for x in sets]), pa.int64()),
            lists(bands, pa.int64()),
            lists(sketches, pa.int64()),
        ],
        ["n_shingles", "set_low", "set_high", "bands", "sketch"],
    )


def similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether the full shingle sets of two texts reach the threshold."""
    out = []
    for a, b in zip(buffers(left), buffers(right)):
        a, b = shingle_set(a), shingle_set(b)
        common = len(np.intersect1d(a, b, assume_unique=True))
        out.append(100 * common >= SIMILARITY_PERCENT * (len(a) + len(b) - common))
    return pa.array(out, pa.bool_())


def rows_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``bucket`` together, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("bucket").to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            part = batch.slice(start, end - start)
            if held and held[-1].column("bucket")[0] != part.column("bucket")[0]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def pairs_between_groups(batches: Iterator[pa.RecordBatch], likeliest_only: bool) -> Iterator[pa.RecordBatch]:
    """Pairs ``a``, ``b`` of different groups in each bucket whose estimated similarity may reach the threshold.

    Either the likeliest partner of each document, or all partners; but one that is surely similar stands for its
    whole group, which ``stands`` marks.
    """
    low, sure = SIMILARITY_PERCENT / 100 - ESTIMATE_ERROR, SIMILARITY_PERCENT / 100 + ESTIMATE_ERROR
    found: list[np.ndarray] = []
    waiting = 0

    def flushed() -> pa.RecordBatch:
        a, b, stands = np.concatenate(found, axis=1)
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(stands > 0)], ["a", "b", "stands"])

    for table in rows_by_key(batches):
        ids, groups, sides = (table.column(x).to_numpy() for x in ("id", "component", "side"))
        sketches, bands = (table.column(x).combine_chunks().flatten().to_numpy().reshape(len(ids), -1) for x in ("sketch", "bands"))
        sizes, band = table.column("n_shingles").to_numpy(), table.column("band")[0].as_py()
        for i in np.flatnonzero(sides <= 0):
            if sides[i] < 0:
                others = np.flatnonzero(sides == 1)
            else:
                others = np.arange(0 if likeliest_only else i + 1, len(ids))
            others = others[groups[others] != groups[i]]
            if not len(others):
                continue
            bits = np.bitwise_count((sketches[others] ^ sketches[i]).view(np.uint64)).reshape(len(others), 2, -1).sum(axis=2)
            alike, (whole, error) = estimated_similarity(bits[:, 0]), set_similarity(bits[:, 1], sizes[others] + sizes[i])
            possible = (alike >= low) & (whole + error >= SIMILARITY_PERCENT / 100)
            certain = (alike >= sure) | (whole - error >= SIMILARITY_PERCENT / 100)
            others, certain, alike = others[possible], certain[possible], np.where(error < ESTIMATE_ERROR, whole, alike)[possible]
            stands = np.zeros(len(others), np.int64)
            if likeliest_only:
                others = others[alike == alike.max(initial=0)][:1]
                stands = stands[: len(others)]
            elif len(others):
                # A pair is returned from the first band that it shares.
                shared = np.where(bands[others] == bands[i], bands[i], np.iinfo(np.int64).max).min(axis=1)
                order = np.lexsort((others, ~certain))
                first = np.zeros(len(others), bool)
                first[order[np.unique(groups[others][order], return_index=True)[1]]] = True
                settled = np.isin(groups[others], groups[others[certain]])
                chosen = np.where(settled, first, shared == band)
                others, stands = others[chosen], settled[chosen].astype(np.int64)
            if len(others):
                found.append(np.stack([np.full(len(others), ids[i]), ids[others], stands]))
                waiting += len(others)
        if waiting > 50_000:
            yield flushed()
            waiting = 0
    if found:
        yield flushed()


def alike_by_sketch(left: Column, right: Column) -> Column:
    """Whether two MinHash sketches differ in few enough bits for the threshold, less the error of the estimate."""
    low = SIMILARITY_PERCENT / 100 - ESTIMATE_ERROR
    most = int(SKETCH_BITS / 2 * (1 - np.exp(-4 * len(FACTORS) * (1 - low) / SKETCH_BITS)))
    differing = F.aggregate(F.zip_with(F.slice(left, 1, SKETCH_BITS // 64), F.slice(right, 1, SKETCH_BITS // 64), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    return differing <= most


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets reach the threshold."""
    near, far = texts.alias("near"), texts.alias("far")
    both = pairs.join(near, F.col("near.id") == F.col("a")).select("a", "b", F.col("near.text").alias("a_text"))
    both = both.join(far, F.col("far.id") == F.col("b"))
    return both.where(F.arrow_udf(similar, "boolean")("a_text", "far.text")).select("a", "b")


def partners(buckets: DataFrame, groups: DataFrame, sketches: DataFrame, likeliest_only: bool) -> DataFrame:
    """Distinct pairs ``a``, ``b`` to confirm between documents that share a bucket but no group yet.

    ``stands`` marks those that were chosen in place of other pairs between a document and a group.
    Buckets of more than ``PIECE`` documents are cut. The members of a bucket's largest group need not meet each other:
    each piece of them meets each piece of the other documents, and those meet among themselves. So the rows that are
    copied follow the pairs between groups, not the size of a group.
    """
    grouped = stored(buckets.join(groups, "id", "left").select("bucket", "id", "n", F.coalesce("component", "id").alias("component")), "grouped")
    # A small bucket is one piece of its own, without a group that is set apart.
    sizes = grouped.groupBy("bucket", "component").agg(F.count("*").alias("members")).groupBy("bucket")
    largest = sizes.agg(F.count("*").alias("groups"), F.max(F.struct("members", "component")).alias("main"), F.sum("members").alias("n")).where("groups > 1")
    largest = largest.select("bucket", "n", F.when(F.col("n") > PIECE, F.col("main.component")).alias("main"), F.when(F.col("n") > PIECE, F.col("main.members")).otherwise(0).alias("members"))
    open_buckets = grouped.drop("n").join(largest, "bucket")
    in_main = F.coalesce(F.col("component") == F.col("main"), F.lit(False))
    main_pieces, pieces = (F.ceil(n / PIECE).cast("int") for n in (F.col("members"), F.col("n") - F.col("members")))
    piece = F.pmod(F.xxhash64("id"), F.when(in_main, main_pieces).otherwise(pieces)).cast("int")
    meeting = lambda kind, first, second, side: F.struct(F.lit(kind).alias("kind"), first.alias("first"), second.alias("second"), side.alias("side"))
    with_others = F.transform(F.sequence(F.lit(0), pieces - 1), lambda other: meeting("main", piece, other, F.lit(1)))
    with_main = F.when(main_pieces > 0, F.transform(F.sequence(F.lit(0), main_pieces - 1), lambda main: meeting("main", main, piece, F.lit(-1)))).otherwise(F.array())
    among_others = F.transform(
        F.sequence(F.lit(0), pieces - 1),
        lambda other: meeting("others", F.least(piece, other), F.greatest(piece, other), F.when(piece == other, 0).when(piece < other, -1).otherwise(1)),
    )
    compared = (
        open_buckets.select("id", "component", "bucket", F.explode(F.when(in_main, with_others).otherwise(F.concat(with_main, among_others))).alias("m"))
        .select("id", "component", "m.side", F.col("bucket").alias("band"), F.xxhash64("bucket", "m.kind", "m.first", "m.second").alias("bucket"))
        .join(sketches, "id")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pairs_between_groups(batches, likeliest_only)

    pairs = compared.mapInArrow(found, "a bigint, b bigint, stands boolean")
    return pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("stands").alias("stands"))


def passed_over(refuted: DataFrame, buckets: DataFrame, groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """Distinct pairs ``a``, ``b`` to confirm between each document of a refuted pair and the group of the other one."""
    ends = refuted.select("a", "b").unionByName(refuted.select(F.col("b").alias("a"), F.col("a").alias("b")))
    group = groups.select(F.col("id").alias("b"), "component")
    open_groups = ends.join(group, "b", "left").select("a", F.coalesce("component", "b").alias("component"))
    joined = groups.select(F.col("id").alias("a"), F.col("component").alias("own"))
    open_groups = open_groups.join(joined, "a", "left").where(F.coalesce("own", "a") != F.col("component")).select("a", "component").distinct()
    members = buckets.join(groups, "id", "left").select("bucket", F.col("id").alias("b"), F.coalesce("component", "id").alias("component"))
    places = buckets.select("bucket", F.col("id").alias("a")).join(open_groups, "a")
    pairs = places.join(members, ["bucket", "component"]).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = pairs.join(refuted, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("id").alias(end), F.col("sketch").alias(f"{end}_sketch")), end)
    return pairs.where(alike_by_sketch(F.col("a_sketch"), F.col("b_sketch"))).select("a", "b")


def groups_of_named(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``near_duplicate_groups`` by the rank of each id among all ids, with the ids put back."""
    names = docs.select(F.col(id).alias("name"), F.lit(0).alias("equal")).where("name IS NOT NULL").distinct()
    numbers = stored(exact_ranks(names, "equal", "name").select("name", F.col("rank").alias("number")), "numbers")
    numbered = docs.select(F.col(id).alias("name"), F.col(text).alias("text")).join(numbers, "name", "left")
    found = near_duplicate_groups(numbered, "number", "text")
    first = numbers.select(F.col("name").alias("first"), F.col("number").alias("component_id"))
    named = found.join(numbers, "number", "left").join(first, "component_id", "left")
    return named.select(F.col("name").alias(id), "n_shingles", F.col("first").alias("component_id"), "kept")


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links of at least 75 % shingle-set similarity; ``kept`` marks
    the document that bears it. Texts that are null or without words have no shingles and link with nothing. Ids are
    meant to be unique; repeated rows each get the result of their text, and rows without an id keep a null group.
    Ids that are no whole numbers, such as texts, are compared in Spark's order.
    """
    if not isinstance(docs.schema[id].dataType, T.IntegralType):
        return groups_of_named(docs, id, text)
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    signed_docs = stored(texts.withColumn("s", F.arrow_udf(signatures, SIGNATURE)("text")).select("id", "s.*"), "signatures")
    # Equal sets are one class from here on, however many documents hold them.
    classes = stored(
        signed_docs.where("n_shingles > 0 and id is not null")
        .groupBy("set_low", "set_high")
        .agg(F.min("id").alias("id"), F.first(F.struct("n_shingles", "bands", "sketch")).alias("s"))
        .select("set_low", "set_high", "id", "s.*"),
        "classes",
    )
    entries = classes.select("id", F.explode("bands").alias("bucket"))
    least = entries.groupBy("bucket").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    shared = stored(entries.join(least, "bucket"), "buckets")
    sketches = classes.select("id", "n_shingles", "bands", "sketch")

    one_each = (
        shared.where("id != least").groupBy("id", "least").agg(F.count("*").alias("n"))
        .groupBy("id").agg(F.max(F.struct("n", -F.col("least"))).alias("best"))
        .select(F.col("id").alias("a"), (-F.col("best.col2")).alias("b"))
    )
    one_each = one_each.join(classes.select(F.col("id").alias("a"), F.col("sketch").alias("a_sketch")), "a")
    one_each = one_each.join(classes.select(F.col("id").alias("b"), F.col("sketch").alias("b_sketch")), "b")
    links = stored(confirmed(one_each.where(alike_by_sketch(F.col("a_sketch"), F.col("b_sketch"))).select("a", "b"), texts), "links")
    groups = stored(smallest_reachable(links), "groups")

    for likeliest_only in (True, False):
        between = stored(partners(shared, groups, sketches, likeliest_only), "between")
        sure = stored(confirmed(between, texts), "links")
        links = links.unionByName(sure)
        groups = stored(smallest_reachable(links), "groups")

    refuted = stored(between.where("stands").join(sure, ["a", "b"], "left_anti").select("a", "b"), "refuted")
    if not refuted.isEmpty():
        links = links.unionByName(stored(confirmed(passed_over(refuted, shared, groups, sketches), texts), "links"))
        groups = stored(smallest_reachable(links), "groups")

    members = classes.join(groups, "id", "left").select("set_low", "set_high", F.coalesce("component", "id").alias("component_id"))
    return (
        signed_docs.select("id", "n_shingles", "set_low", "set_high")
        .join(members, ["set_low", "set_high"], "left")
        .select(
            F.col("id").alias(id),
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id) == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read(spark, tables_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns."""
    dropped = near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
