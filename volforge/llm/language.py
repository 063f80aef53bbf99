"""Language identification by compression.

A text is encoded once per language with a zstandard compressor that starts from a raw-content dictionary of that
language. The language whose dictionary leaves the fewest bytes wins; if the runner-up needs almost as few, the
decision is rejected.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volforge.llm.tables import read, uniform, unused

NOT_LETTERS = re.compile(r"[\W\d_]+")

#: Characters encoded at once. Short pieces keep the dictionary, not the text's own past, the main source of matches.
PIECE = 4096

#: Bytes by which two encodings must differ to count as clearly different in the score.
SCORE_BYTES = 4.0

RESULT = "struct<lang_pred: string, score: double, margin: double>"


def letters_only(text: str) -> str:
    """Lower-case words with single spaces: case, digits and marks say nothing about the language."""
    return NOT_LETTERS.sub(" ", text.lower())


def learn_dictionaries(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    dictionary_bytes: int = 65536,
    snippet_chars: int = 512,
    all_bytes: int = 200 * 65536,
) -> dict[str, bytes]:
    """A raw-content dictionary for each language of the labelled rows, most frequent language first.

    The dictionaries hold ``dictionary_bytes`` each, cut from snippets at hash-chosen places of hash-chosen texts.
    If there are so many languages that this exceeds ``all_bytes``, they share those equally, a snippet each at least.
    The driver receives about three times the training sample. Rows without text or language are left out; without any
    labelled row there is no dictionary.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    # Copies of a text are drawn together and count once, so the rate follows from the distinct texts.
    sizes = labelled.groupBy("lang", F.xxhash64("text").alias("hash")).agg(F.count("*").alias("n")).groupBy("lang").agg(F.sum("n").alias("n"), F.count("*").alias("texts"))
    counts = {r["lang"]: r["texts"] for r in sizes.orderBy(F.desc("n"), "lang").collect()}
    if not counts:
        return {}
    dictionary_bytes = max(snippet_chars, min(dictionary_bytes, all_bytes // len(counts)))
    wanted = 2 * dictionary_bytes // snippet_chars + 8
    rates = labelled.sparkSession.createDataFrame([(name, min(1.0, wanted / n)) for name, n in counts.items()], "lang string, rate double")
    place = F.pmod(F.xxhash64("text", F.lit("place")), F.greatest(F.length("text") - snippet_chars, F.lit(0)) + 1)
    rows = (
        labelled.join(F.broadcast(rates), "lang")
        .where(uniform(F.col("text"), F.lit("sample")) < F.col("rate"))
        .select("lang", F.substring("text", place.cast("int") + 1, F.lit(snippet_chars)).alias("snippet"))
        .distinct()
        .orderBy("lang", F.xxhash64("snippet"), "snippet")
        .collect()
    )
    snippets: dict[str, list[str]] = {name: [] for name in counts}
    for row in rows:
        snippets[row["lang"]].append(letters_only(row["snippet"]))
    return {name: " ".join(parts).encode()[:dictionary_bytes] for name, parts in snippets.items() if parts}


def compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    """One compressor for each language."""
    how = zstandard.ZstdCompressionParameters(
        compression_level=3, strategy=zstandard.STRATEGY_GREEDY, min_match=3, hash_log=14, chain_log=14, search_log=2, write_content_size=False
    )
    made = []
    for _, content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=how)
        made.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=how))
    return made


def classify(text: str, languages: list[str], encoders: list[zstandard.ZstdCompressor]) -> tuple[str, float, float]:
    """Language, score and relative margin of one text; equal sizes go to the more frequent language."""
    words = letters_only(text)
    if not languages or not any(map(str.isalpha, words)):  # number signs such as ² count as word characters
        return "und", 0.0, 0.0
    pieces = [words[i : i + PIECE].encode() for i in range(0, len(words), PIECE)]
    sizes = [sum(len(encoder.compress(piece)) for piece in pieces) for encoder in encoders]
    least = min(sizes)
    score = 1 / sum(2.0 ** (max(least - size, -1000) / SCORE_BYTES) for size in sizes)
    second = sorted(sizes)[1] if len(sizes) > 1 else 2 * least
    return languages[sizes.index(least)], score, 1 - least / second


def predict_language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct of ``lang_pred``, ``score`` (0 to 1) and ``margin`` for every text, read whole.

    ``lang_pred`` is ``und`` with score 0 if the text is null or has no letter. ``margin`` is the share of bytes that
    the best dictionary saves against the second best.
    """
    learned = tuple(dictionaries.items())
    ready: list[zstandard.ZstdCompressor] = []  # made once in each task

    @F.arrow_udf(RESULT)
    def predicted(texts: pa.Array) -> pa.Array:
        if learned and not ready:
            ready.extend(compressors(learned))
        names = [name for name, _ in learned]
        found = [classify(text.as_py() or "", names, ready) for text in texts]
        columns = list(zip(*found)) or [[], [], []]
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.float64())],
            ["lang_pred", "score", "margin"],
        )

    return predicted(text)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.005) -> DataFrame:
    """Every row with ``lang_pred``, ``score``, ``margin`` and ``rejected`` (no letters, or a margin below the least).

    Existing columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "margin", "rejected")
    found = unused("language", docs)
    return (
        docs.withColumn(found, predict_language(F.col("text"), dictionaries))
        .select("*", f"{found}.*")
        .drop(found)
        .withColumn("rejected", (F.col("lang_pred") == "und") | (F.col("margin") < min_margin))
    )


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from about two thirds of them.

    Documents whose ``crc32(doc_id) % 3`` is 1 are held out, so their predictions measure the accuracy.
    """
    docs = read(spark, tables_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    dictionaries = learn_dictionaries(docs.where(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), dictionaries).select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "rejected"
    )


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is clear, with all their columns, learned from their own ``lang`` labels.

    Without any labelled document nothing can be told apart, and all documents stay.
    """
    dictionaries = learn_dictionaries(docs)
    if not dictionaries:
        return docs
    name = unused("language", docs)
    found = docs.withColumn(name, predict_language(F.col("text"), dictionaries))
    return found.where((F.col(f"{name}.lang_pred") != "und") & (F.col(f"{name}.margin") >= 0.005)).select(*docs.columns)
