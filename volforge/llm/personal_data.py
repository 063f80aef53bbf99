"""Personal data in text, by patterns and by weak supervision.

E-mail addresses, network addresses, payment cards and international phone numbers are found by strict patterns. Looser
patterns propose further spans: names, phone numbers without a country code, cards written next to other numbers,
account numbers, disguised e-mail addresses. Labelers (form, word lists, context, surroundings) vote on every span or
abstain. Expectation maximisation over all spans estimates how reliable each labeler is, without any label, and the
resulting probabilities train a classifier that also sees the shape of a span. It decides which of the further spans stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volforge.llm.tables import read, stored
from volforge.llm.words import STARTS_CHAR

STRICT = ["email", "ip", "card", "phone"]
FURTHER = ["name", "local_phone", "inner_card", "account", "hidden_email"]
KINDS = STRICT + FURTHER

LOCAL_PART = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
AT_DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match starts where a run of digits does; trying its later digits would give nothing new and take long.
IP = re.compile(rb"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
DIGITS = re.compile(rb"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")

NAME = re.compile(rb"(?<![A-Za-z\x80-\xFF])(?:(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Sra?|Mme)\.?\x20)?[A-Z][a-z]{1,20}\x20[A-Z][a-z]{1,20}(?![A-Za-z\x80-\xFF])")
LOCAL_PHONE = re.compile(rb"(?<![0-9+().-])(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20./-])[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])")
ACCOUNT = re.compile(rb"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
HIDDEN_EMAIL = re.compile(rb"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]{1,63})+")
BRACKETED_AT = re.compile(rb"[\[(]at[\])]")
CARD_DIGITS = re.compile(rb"(?<![0-9])[0-9]{13,19}(?![0-9])")
FIRST_WORD = re.compile(rb"[A-Za-z]+")

#: Frequent given names.
GIVEN_NAMES = frozenset(
    b"Alexander Alice Amanda Andrea Andreas Andrew Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Christian "
    b"Christine Claire Daniel David Elena Elizabeth Emily Emma Eric Francisco Frank George Hans Helen Isabel James Jean "
    b"Jennifer Jessica Johannes John Jose Joseph Juan Julia Karen Karl Laura Linda Louis Lucia Manuel Maria Marie Mark "
    b"Martin Mary Matthew Michael Michel Monika Nicole Olivia Patricia Paul Peter Philippe Pierre Rachel Richard Robert "
    b"Sandra Sarah Sofia Sophie Stefan Stephen Susan Susanne Thomas Ursula William Wolfgang".split()
)
TITLES = frozenset(b"Mr Mrs Ms Dr Prof Herr Frau Sr Sra Mme".split())
KNOWN_NAMES = GIVEN_NAMES | TITLES

#: Words before a span that speak for or against personal data.
PERSONAL = re.compile(rb"\b(?:phone|mobile|call|tel|fax|contact|e-?mail|write to|name is|dear|signed|regards|card|visa|mastercard|account|iban|telefon|anruf|llame|appel)", re.IGNORECASE)
IMPERSONAL = re.compile(rb"\b(?:version|isbn|issn|order|invoice|figure|table|page|section|total|price|serial|part no|license|copyright)", re.IGNORECASE)
REACH = 32

#: Chance of a span to be personal data before any vote.
PRIOR = 0.25

#: Votes against, none and for that are presumed before counting, in spans that are not personal and in those that are.
PRESUMED = np.array([[8.0, 1.0, 1.0], [1.0, 1.0, 8.0]])

LABELERS = ["form", "word_list", "context", "surroundings"]
CONTEXT_SLOTS = 64

SPANS = "array<struct<kind: string, start: bigint, end: bigint, votes: array<tinyint>, traits: array<smallint>>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("votes", pa.list_(pa.int8())), ("traits", pa.list_(pa.int16()))]))


def passes_luhn(digits: bytes) -> bool:
    doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return sum(d - 48 if i % 2 == 0 else doubled[d - 48] for i, d in enumerate(reversed(digits))) % 10 == 0


def passes_iban(account: bytes) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(chr(c), 36)) for c in moved)) % 97 == 1


def digits_of(text: bytes) -> bytes:
    return re.sub(rb"[^0-9]", b"", text)


def emails(text: bytes) -> Iterator[tuple[int, int]]:
    """Every address, each found from its only '@'."""
    last = 0
    at = text.find(b"@")
    while at >= 0:
        start = at - len(text[last:at]) + len(text[last:at].rstrip(LOCAL_PART))
        domain = AT_DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        last = domain.end() if domain else at + 1
        at = text.find(b"@", last)


def strict_spans(text: bytes) -> list[tuple[int, int, int]]:
    """(kind, start, end) in bytes of what the strict patterns find, by kind and place."""
    spans = [(0, *span) for span in emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(part) <= 3 and int(part) <= 255 for part in (g.lstrip(b"0") or b"0" for g in m.groups()))]
    spans += [(2, *m.span()) for m in DIGITS.finditer(text) if 13 <= m.end() - m.start() <= 37 and 13 <= len(d := digits_of(m[0])) <= 19 and passes_luhn(d)]
    return spans + [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]


def further_spans(text: bytes, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """What the looser patterns propose outside the strict spans."""
    spans = [(5, *m.span()) for m in LOCAL_PHONE.finditer(text)] + [(7, *m.span()) for m in ACCOUNT.finditer(text)]
    spans += [(4, *m.span()) for m in NAME.finditer(text) if FIRST_WORD.match(m[0])[0] in KNOWN_NAMES or PERSONAL.search(text, max(0, m.start() - REACH), m.start())]
    spans += [(8, *m.span()) for m in HIDDEN_EMAIL.finditer(text)] if BRACKETED_AT.search(text) else []
    for m in DIGITS.finditer(text):
        if m.end() - m.start() > 13:  # numbers that stand next to each other
            blocks = CARD_DIGITS.finditer(text, *m.span())
            spans += [(6, *b.span()) for b in blocks if b.span() != m.span()]
    taken = sorted((start, end) for _, start, end in strict)
    starts = [start for start, _ in taken]
    ends = np.maximum.accumulate([end for _, end in taken]) if taken else np.zeros(0, np.int64)
    free = lambda start, end: not (k := int(np.searchsorted(starts, end))) or ends[k - 1] <= start
    return sorted(span for span in spans if free(*span[1:]))


def votes(text: bytes, kind: int, start: int, end: int) -> list[int]:
    """What each labeler says: 1 personal, -1 not, 0 no opinion."""
    span, digits = text[start:end], digits_of(text[start:end])
    dull = len(digits) > 6 and (len(set(digits)) <= 2 or digits in b"01234567890123456789")
    if kind in (2, 6):
        form = 1 if passes_luhn(digits) and not dull else -1
    elif kind == 7:
        form = 1 if passes_iban(span.replace(b" ", b"")) else -1
    elif kind == 4:
        form = 0
    else:
        form = -1 if dull else 1 if kind != 5 or len(digits) >= 9 else 0
    listed = 0 if kind != 4 else 1 if FIRST_WORD.match(span)[0] in KNOWN_NAMES else -1
    before = text[max(0, start - REACH) : start]
    context = -1 if IMPERSONAL.search(before) else 1 if PERSONAL.search(before) else 0
    joined = (start and text[start - 1 : start] in b"/=_#&") or text[end : end + 1] in (b"/", b"=", b"_", b"#", b"&")
    return [form, listed, context, -1 if joined else 0]


def traits(text: bytes, kind: int, start: int, end: int) -> list[int]:
    """Places of the ones in the vector that the classifier sees besides the votes: kind, length, share of digits, word before."""
    word = re.search(rb"([A-Za-z\x80-\xFF]+)[^A-Za-z\x80-\xFF]*$", text[max(0, start - REACH) : start])
    share = 4 * len(digits_of(text[start:end])) // max(1, end - start)
    return [kind, 9 + min(7, (end - start) // 6), 17 + share, 22 + crc32(word[1].lower() if word else b"") % CONTEXT_SLOTS]


TRAITS = 22 + CONTEXT_SLOTS


def found_spans(texts: pa.Array) -> pa.Array:
    rows = []
    for value in texts:
        text = value.as_buffer().to_pybytes() if value.is_valid else b""
        strict = strict_spans(text)
        spans = strict + further_spans(text, strict)
        if spans and not text.isascii():
            chars = np.concatenate([[0], np.cumsum(STARTS_CHAR[np.frombuffer(text, np.uint8)])])
            place = lambda at: int(chars[at])
        else:
            place = int
        rows.append([{"kind": KINDS[k], "start": place(s), "end": place(e), "votes": votes(text, k, s, e), "traits": traits(text, k, s, e)} for k, s, e in spans])
    return pa.array(rows, SPAN_TYPE)


def learn_reliabilities(patterns: list[tuple[tuple[int, ...], bool, int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability of personal data for each distinct pattern of votes.

    ``patterns`` are votes, whether a strict pattern found the spans, and their number. What strict patterns found is
    personal; the rest is fitted by expectation maximisation, starting from the majority of the votes. Each labeler has a
    chance of voting each way in either class. A vote never counts against its own meaning, and abstaining says nothing.
    """
    cast = np.array([p for p, _, _ in patterns]) + 1
    strict = np.array([s for _, s, _ in patterns])
    times = np.array([n for _, _, n in patterns], float)
    likely = 1 / (1 + np.exp(-2.0 * (cast - 1).sum(axis=1)))
    for _ in range(rounds):
        personal = np.where(strict, 1.0, likely)
        weights = times * np.stack([1 - personal, personal])
        chance = np.stack([(weights @ (cast == v) + PRESUMED[:, v, None]) / (weights.sum(axis=1, keepdims=True) + PRESUMED.sum(axis=1, keepdims=True)) for v in range(3)])
        effect = np.log(chance[:, 1] / chance[:, 0])
        effect[0], effect[1], effect[2] = np.minimum(effect[0], 0), 0, np.maximum(effect[2], 0)
        scores = np.log(PRIOR / (1 - PRIOR)) + effect[cast, np.arange(cast.shape[1])].sum(axis=1)
        likely = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    return {pattern: float(p) for (pattern, strict, _), p in zip(patterns, likely) if not strict}


def encoded(cast: list[list[int]], marks: list[list[int]]) -> np.ndarray:
    """A row of zeros and ones for each span: how every labeler voted, then the traits, then a constant."""
    rows = np.zeros((len(cast), 3 * len(LABELERS) + TRAITS + 1), np.float32)
    row = np.arange(len(cast))[:, None]
    if len(cast):
        rows[row, np.array(cast) + 1 + 3 * np.arange(len(LABELERS))] = 1
        rows[row, np.array(marks) + 3 * len(LABELERS)] = 1
    rows[:, -1] = 1
    return rows


def train_classifier(features: np.ndarray, targets: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Weights of a logistic regression on probabilities, by gradient descent with a little shrinkage."""
    weights = np.zeros(features.shape[1])
    for _ in range(rounds):
        predicted = 1 / (1 + np.exp(-features @ weights))
        weights -= 0.5 * (features.T @ (predicted - targets) / len(targets) + 0.002 * weights)
    return weights


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text", least: float = 0.5, training_spans: int = 20_000) -> DataFrame:
    """One row per document: its id and ``spans``, the personal data in its text, by kind and place.

    A span has a ``kind``, a ``start`` and an ``end`` (exclusive) in code points. What the strict patterns find always
    stays; further spans need a probability of ``least`` both from the votes and from the classifier. Reliabilities come from the votes on all
    spans; the classifier is trained on about ``training_spans`` of the further ones, drawn by hash. Null and empty texts have no
    spans; rows with the same id count each; other columns are left out.
    """
    found = stored(docs.select(F.col(id).alias("_id"), F.arrow_udf(found_spans, SPANS)(text).alias("spans")), "personal-spans")
    each = found.select("_id", F.explode("spans").alias("s")).select("_id", "s.*")
    each = each.withColumn("strict", F.col("kind").isin(STRICT))
    patterns = [(tuple(r["votes"]), r["strict"], r["n"]) for r in each.groupBy("votes", "strict").agg(F.count("*").alias("n")).orderBy("votes", "strict").collect()]
    total = sum(n for _, strict, n in patterns if not strict)
    weights, probability = None, {}
    if total:
        probability = learn_reliabilities(patterns)
        drawn = F.pmod(F.xxhash64("_id", "kind", "start"), F.lit(1 << 30)) < int(2**30 * min(1.0, training_spans / total))
        sample = each.where(~F.col("strict") & drawn).orderBy("_id", "kind", "start").select("votes", "traits").collect()
        if sample:
            weights = train_classifier(encoded([r["votes"] for r in sample], [r["traits"] for r in sample]), np.array([probability[tuple(r["votes"])] for r in sample]))

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def kept(rows: pa.Array) -> pa.Array:
        out = []
        for spans in rows.to_pylist():
            further = [s for s in spans if s["kind"] in FURTHER]
            if further and weights is not None:
                odds = encoded([s["votes"] for s in further], [s["traits"] for s in further]) @ weights
                further = [s for s, x in zip(further, odds) if min(probability[tuple(s["votes"])], 1 / (1 + np.exp(-x))) >= least]
            out.append([{k: s[k] for k in ("kind", "start", "end")} for s in [*(s for s in spans if s["kind"] in STRICT), *further]])
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return found.select(F.col("_id").alias(id), kept("spans").alias("spans"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by strict pattern, a digest of those spans, and all spans."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(read(spark, tables_dir, "documents")).select(
        "doc_id",
        *map(count, STRICT),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(STRICT))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
