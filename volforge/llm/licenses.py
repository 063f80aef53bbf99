"""License notices by exact set-similarity join.

A text bears a license if any 64 words in a row contain at least 85 % of a notice's distinct words; notices may be
wrapped over several lines. Words are ordered by how rare they are in all documents. A block of words that reaches the
threshold must hold one of a notice's rarest words (prefix filter), enough words at all (length filter), and behind its
rarest common word enough words of the notice that come later in that order (positional filter). So only few blocks are
compared in full and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volforge.llm.tables import read
from volforge.llm.words import ALPHANUMERIC, LOWER, buffers, hashed_spans, word_bounds, word_hashes

#: Phrases whose words in a row name a license.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual notices, without version numbers.
NOTICES = {
    "Licensed under the Apache License, Version": "apache",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "Licensed under CC BY-NC": "cc-by-nc",
    "Licensed under CC BY-ND": "cc-by-nd",
    "Licensed under CC BY-SA": "cc-by-sa",
    "This work is licensed under the GNU General Public License, version": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
}

CONTAINMENT_PERCENT = 85

#: Words in a row, across line ends, among which a notice's words must stand.
BLOCK_WORDS = 64

RESULT = "struct<n_words: bigint, places: array<struct<word: bigint, label: string>>, notices: array<struct<word: bigint, label: string, containment: double>>>"


def hashes_of(text: str) -> np.ndarray:
    return word_hashes(np.frombuffer(text.encode(), np.uint8), ALPHANUMERIC)


def word_counts(docs: DataFrame, text: str, vocabulary: np.ndarray) -> dict[int, int]:
    """How often each hash of the sorted vocabulary occurs in all documents. One row per batch and word is summed."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(len(vocabulary), np.int64)
            for raw in buffers(batch.column(0)):
                words = word_hashes(raw, ALPHANUMERIC)
                places = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                total += np.bincount(places[vocabulary[places] == words], minlength=len(vocabulary))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    rows = docs.select(text).mapInArrow(counted, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {int(vocabulary[r["word"]]): r["n"] for r in rows}


def most_common(words: np.ndarray, ordered: np.ndarray) -> int:
    """Most distinct words that a block can share with a notice, from the place of their rarest common word in the order."""
    by_value = np.argsort(ordered)
    ranks = by_value[np.searchsorted(ordered, words, sorter=by_value)]
    rarest = ranks.min()
    return 1 + min(len(ordered) - 1 - int(rarest), len(np.unique(ranks[ranks > rarest])))


def occurrences(places: list[int], words: list[int], least: int) -> Iterator[tuple[int, int]]:
    """First word and number of distinct words of each notice found, from the places of a notice's words in a text.

    Of the runs of up to ``BLOCK_WORDS`` words that hold at least ``least`` distinct ones, the fullest and then the
    shortest come first; later ones lie between them.
    """
    gaps = [(0, len(places))]
    while gaps:
        low, high = gaps.pop()
        runs = []
        for i in range(low, high):
            seen: set[int] = set()
            end = i
            for k in range(i, high):
                if places[k] >= places[i] + BLOCK_WORDS:
                    break
                if words[k] not in seen:
                    seen.add(words[k])
                    end = k + 1
            if len(seen) >= least:
                runs.append((-len(seen), places[end - 1] - places[i], i, end))
        taken = np.zeros(high - low + 1, bool)
        for negative, _, first, end in sorted(runs):
            if not taken[first - low : end - low].any():
                taken[first - low : end - low] = True
                yield places[first], -negative
        if runs:
            edges = np.flatnonzero(np.diff(np.concatenate([[True], taken[:-1], [True]]).astype(np.int8))) + low
            gaps += [(int(x), int(y)) for x, y in zip(edges[::2], edges[1::2]) if y - x >= least]


def find_licenses(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Every row with a struct ``licenses``: ``n_words``, the ``places`` of phrases and the ``notices`` found.

    Places and notices name their label and the first word of the phrase or notice, counted from 0. Null texts have no
    words. An existing column ``licenses`` is replaced. Phrases and notices are settings of a few lines each; they are held in every task.
    """
    wanted = [(hashes_of(phrase), label) for phrase, label in phrases.items()]
    vocabulary = np.unique(np.concatenate([hashes_of(notice) for notice in notices]))
    counts = word_counts(docs, text, vocabulary)
    templates = []
    for notice, label in notices.items():
        ordered = sorted(set(hashes_of(notice).tolist()), key=lambda word: (counts.get(word, 0), word))
        templates.append((np.array(ordered, np.uint64), -(-CONTAINMENT_PERCENT * len(ordered) // 100), label))
    by_rare_word: dict[int, list[int]] = {}
    for t, (ordered, least, _) in enumerate(templates):
        for word in ordered[: len(ordered) - least + 1].tolist():
            by_rare_word.setdefault(word, []).append(t)
    rare = np.array(sorted(by_rare_word), np.uint64)

    def notices_in(words: np.ndarray) -> list[dict]:
        hits = np.flatnonzero(rare[np.minimum(np.searchsorted(rare, words), len(rare) - 1)] == words)
        near: dict[int, list[int]] = {}
        for hit, word in zip(hits.tolist(), words[hits].tolist()):
            for t in by_rare_word[word]:
                near.setdefault(t, []).append(hit)
        best: dict[tuple[int, str], float] = {}
        for t, around in near.items():
            ordered, least, label = templates[t]
            cuts = [0, *(np.flatnonzero(np.diff(around) >= 2 * BLOCK_WORDS) + 1).tolist(), len(around)]
            for i, k in zip(cuts, cuts[1:]):
                first = max(0, around[i] - BLOCK_WORDS + 1)
                block = words[first : around[k - 1] + BLOCK_WORDS]
                places = np.flatnonzero(np.isin(block, ordered))
                if len(places) < least or most_common(block[places], ordered) < least:
                    continue
                for word, common in occurrences((places + first).tolist(), block[places].tolist(), least):
                    best[word, label] = max(common / len(ordered), best.get((word, label), 0.0))
        return [{"word": first, "label": label, "containment": share} for (first, label), share in sorted(best.items())]

    @F.arrow_udf(RESULT)
    def searched(texts: pa.Array) -> pa.Array:
        rows = []
        for raw in buffers(texts):
            starts, ends = word_bounds(raw, ALPHANUMERIC)
            words = hashed_spans(LOWER[raw], starts, ends) if len(starts) else np.zeros(0, np.uint64)
            places = []
            for phrase, label in wanted:
                size = max(0, len(words) - len(phrase) + 1)
                same = np.flatnonzero(words[:size] == phrase[0])
                for i in range(1, len(phrase)):
                    same = same[words[same + i] == phrase[i]]
                places += [{"word": int(word), "label": label} for word in same]
            rows.append({"n_words": len(words), "places": places, "notices": notices_in(words)})
        kind = pa.struct([
            ("n_words", pa.int64()),
            ("places", pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
            ("notices", pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string()), ("containment", pa.float64())]))),
        ])
        return pa.array(rows, kind)

    return docs.withColumn("licenses", searched(text))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document.

    ``score`` is the greatest containment of a notice, and 1 where a phrase names the license.
    """
    found = find_licenses(read(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")
    named = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        named(F.col("places.label")).alias("base_labels"),
        named(F.concat("places.label", "notices.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"),
    )
