"""Secrets in text, by pattern and by compression novelty.

Well-known forms are found by pattern. Any other long token that stands after a sensitive word is measured: how many
bytes does it add when its surroundings are compressed with zstandard, starting from a dictionary of identifiers? Names
and repeated values add little; a random string adds nearly its own length and is reported. The sensitive word also
counts for the tokens that follow a reported one directly, as in lists and values of several lines. A private key between
its BEGIN and END lines is reported whole.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volforge.llm.tables import read
from volforge.llm.words import STARTS_CHAR, buffers, word_bounds

ASSIGNED = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]+")
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX, LEAST_NOVEL = 12, 18, 16, 16
KINDS = ["assign", "access", "hex", "novel"]

SENSITIVE = re.compile(rb"key|secret|token|passw|pwd|credential|auth|bearer|private|signature|session|cookie", re.IGNORECASE)

#: A private key in text form, and what may stand between two tokens that follow each other directly.
PRIVATE_KEY = re.compile(rb"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----((?:[^-]|-(?!----))*+)-----END ")
BETWEEN = re.compile(rb"(?:\\[nrt]|[^A-Za-z0-9\x80-\xFF])*+")
KEY_END = re.compile(rb"[A-Za-z0-9+/=]{4,}")

#: Bytes before a token in which a sensitive word must stand, and bytes on each side that it is compressed with.
REACH, AROUND = 48, 512

#: Added bytes per character from which a token counts as random.
NOVELTY = 0.7

#: The same for a token that directly follows a secret: among random strings a further one adds up to a tenth less.
NOVELTY_AFTER = 0.6

#: Names that are common in code and settings.
IDENTIFIERS = (
    b"access_key access_token api_key application authorization authentication bearer certificate client_id client_secret "
    b"config configuration connection_string container controller credentials customer database default description "
    b"development directory document element encryption endpoint environment example exception extension filename "
    b"function generator hostname identifier implementation index information instance interface localhost location "
    b"management message middleware module namespace network notification number object operation organization package "
    b"parameter password permission placeholder private_key processor production profile property protocol provider "
    b"public_key refresh_token region registry repository request resource response return security server service "
    b"session_id settings signature source storage string subscription template temporary test transaction undefined "
    b"username validation value variable version your_api_key your_secret_here changeme xxxxxxxxxxxxxxxx 0000000000000000 "
    b"abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 http:// https:// www. .com .org .html .json .yaml"
)

SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"

IS_HEX = np.isin(np.arange(256), np.frombuffer(b"0123456789abcdef", np.uint8))
IS_TOKEN = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", np.uint8))


def long_runs(raw: np.ndarray, members: np.ndarray, least: int) -> list[tuple[int, int]]:
    starts, ends = word_bounds(raw, members)
    long = ends - starts >= least
    return list(zip(starts[long].tolist(), ends[long].tolist()))


def novelty(text: bytes, start: int, end: int, compressor: zstandard.ZstdCompressor) -> float:
    """Bytes that a token adds to its compressed surroundings, per byte of its own."""
    around = text[max(0, start - AROUND) : start] + text[end : end + AROUND]
    return (len(compressor.compress(around + text[start:end])) - len(compressor.compress(around))) / (end - start)


def private_key_spans(text: bytes, raw: np.ndarray) -> list[tuple[int, int, int]]:
    """The lines of private keys: long tokens, and the shorter ones that end a key."""
    spans = []
    for key in PRIVATE_KEY.finditer(text):
        lines = [(start + key.start(1), end + key.start(1)) for start, end in long_runs(raw[key.start(1) : key.end(1)], IS_TOKEN, LEAST_NOVEL)]
        if lines:
            lines += [m.span() for m in KEY_END.finditer(text, lines[-1][1], key.end(1))]
        spans += [(start, 3, end) for start, end in lines]
    return spans


def secret_spans(text: bytes, raw: np.ndarray, compressor: zstandard.ZstdCompressor) -> list[tuple[int, int, int]]:
    """(start, kind, end) in bytes of every secret, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    spans += [(start, 2, end) for start, end in long_runs(raw, IS_HEX, LEAST_HEX)]
    spans += private_key_spans(text, raw)
    known = sorted(spans)
    firsts = [span[0] for span in known]
    lasts = np.maximum.accumulate([span[2] for span in known]) if known else np.zeros(0, np.int64)
    reported = None  # end of the last token in a row that began with a reported one
    for start, end in long_runs(raw, IS_TOKEN, LEAST_NOVEL):
        before = int(np.searchsorted(firsts, end))
        covered = bool(before and lasts[before - 1] > start)
        sensitive = SENSITIVE.search(text, max(0, start - REACH), end if covered else start)
        follows = reported is not None and BETWEEN.fullmatch(text, reported, start)
        if not sensitive and not follows:
            continue
        novel = not covered and novelty(text, start, end, compressor) >= (NOVELTY_AFTER if follows else NOVELTY)
        if novel:
            spans.append((start, 3, end))
        if novel or covered or follows:
            reported = end
    return sorted(spans)


def found_secrets(texts: pa.Array) -> pa.Array:
    dictionary = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=False)
    rows = []
    for raw in buffers(texts):
        spans = secret_spans(raw.tobytes(), raw, compressor)
        if spans:
            chars = np.concatenate([[0], np.cumsum(STARTS_CHAR[raw])])
            rows.append([{"kind": KINDS[kind], "start": int(chars[start]), "end": int(chars[end])} for start, kind, end in spans])
        else:
            rows.append([])
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row with ``secrets``, the spans of its text that look like secrets, in order.

    A span has a ``kind``, a ``start`` and an ``end`` (exclusive) in code points. Kinds are ``assign`` (a value given to
    a password, secret, token or key), ``access`` (access key ids), ``hex`` (long hexadecimal strings) and ``novel``
    (incompressible tokens in a sensitive context that none of the others covers). Null texts have none. An existing
    column ``secrets`` is replaced.
    """
    return docs.withColumn("secrets", F.arrow_udf(found_secrets, SPANS)(text))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans."""
    found = find_secrets(read(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
