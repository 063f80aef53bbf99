"""Document quality by weak supervision.

Simple rules vote good, bad or abstain on each document. Expectation maximisation over all documents estimates how
often each rule votes each way on good and on bad documents, without any label, and each document gets the posterior
probability of being good. No single rule can reject a document that the others support.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volforge.llm.tables import read, stored
from volforge.llm.words import NOT_SPACE, STARTS_CHAR, buffers, hashed_spans, ngram_hashes, word_bounds

WINDOW_WORDS = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals"]

IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
IS_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)
IS_LETTER = IS_CAPITAL | ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 0xC0)


def repeated_words(hashes: np.ndarray) -> int:
    """Words inside five-word windows that the text holds twice or more, the first time included."""
    windows = ngram_hashes(hashes, WINDOW_WORDS)
    if not len(windows):
        return 0
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW_WORDS] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def counts(raw: np.ndarray) -> tuple[int, ...]:
    starts, ends = word_bounds(raw, NOT_SPACE)
    if not len(starts):
        return 0, 0, int(IS_SYMBOL[raw].sum()), 0, 0, 0, 0
    letters = np.bincount(raw, minlength=256)
    return (
        len(starts),
        int(letters[STARTS_CHAR & NOT_SPACE].sum()),
        int(letters[IS_SYMBOL].sum()),
        repeated_lines(raw.tobytes()),
        repeated_words(hashed_spans(raw, starts, ends)),
        int(letters[IS_LETTER].sum()),
        int(letters[IS_CAPITAL].sum()),
    )


def text_counts(texts: pa.Array) -> pa.Array:
    rows = np.array([counts(raw) for raw in buffers(texts)], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(COUNTS))], COUNTS)


def vote(value: Column, good: Column, bad: Column) -> Column:
    """1 for good, -1 for bad, 0 to abstain, also without a value."""
    return F.when(value.isNull(), 0).when(good, 1).when(bad, -1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The rules, over the counted columns. Between its two limits a rule abstains."""
    share = lambda part, whole: F.try_divide(F.col(part), F.col(whole))
    limits = {
        "repeats": (share("n_repeat_words", "n_words"), 0.02, 0.10),
        "symbols": (share("n_symbols", "n_words"), 0.02, 0.15),
        "lines": (share("n_dup_lines", "n_words"), 0.0, 0.005),
        "capitals": (share("n_capitals", "n_letters"), 0.10, 0.40),
        "marks": (1 - share("n_letters", "word_chars"), 0.10, 0.25),
        "long_words": (share("word_chars", "n_words"), 9.0, 14.0),
    }
    return {name: vote(value, value <= good, value > bad) for name, (value, good, bad) in limits.items()}


def learn_accuracies(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, np.ndarray]:
    """The log odds of a good document, and for each rule and vote (-1, 0, 1) what the vote adds to them.

    ``patterns`` are the distinct vote vectors with their number of documents. Two classes are fitted by expectation
    maximisation, starting from the verdict that any vote for bad is right; the smoothing counts one document of each kind.
    """
    votes = np.array([p for p, _ in patterns], np.int64) + 1
    weight = np.array([n for _, n in patterns], float)
    good = np.where((votes == 0).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        odds = math.log((weight @ good + 1) / (weight @ (1 - good) + 1))
        effect = np.zeros((votes.shape[1], 3))
        for v in range(3):
            cast = votes == v
            effect[:, v] = np.log(((weight * good) @ cast + 1) / (weight @ good + 3)) - np.log(((weight * (1 - good)) @ cast + 1) / (weight @ (1 - good) + 3))
        # A vote for good never counts against a document, nor one for bad in its favour.
        effect[:, 0], effect[:, 2] = np.minimum(effect[:, 0], 0), np.maximum(effect[:, 2], 0)
        good = 1 / (1 + np.exp(-np.clip(odds + effect[np.arange(votes.shape[1]), votes].sum(axis=1), -500, 500)))
    return odds, effect


def judged(docs: DataFrame, id: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``quality`` (probability of being good) and ``kept``.

    ``base_failed`` marks texts of fewer than 10 words, null ones included, and those with over 20 % of their words
    in repeated windows; they are never kept. The driver receives only the distinct vote vectors, 3^6 at most.
    """
    counted = stored(docs.select(F.col(id).alias("_id"), F.arrow_udf(text_counts, ", ".join(f"{name} bigint" for name in COUNTS))(text).alias("c")).select("_id", "c.*"), "quality-counts")
    rules = rule_votes()
    voted = counted.select(F.array(*rules.values()).alias("votes")).groupBy("votes").agg(F.count("*").alias("n")).orderBy("votes").collect()
    quality = F.lit(None).cast("double")
    if voted:
        odds, effect = learn_accuracies([(tuple(r["votes"]), r["n"]) for r in voted])
        for (name, cast), (bad, none, good) in zip(rules.items(), effect.tolist()):
            odds = F.when(cast == 1, good).when(cast == -1, bad).otherwise(none) + odds
        quality = 1 / (1 + F.exp(-odds))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.select(F.col("_id").alias(id), *COUNTS, failed.alias("base_failed"), quality.alias("quality")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= least)
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, quality probability and verdict of every document."""
    found = judged(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
