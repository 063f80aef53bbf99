"""Words of whole texts and their 64-bit hashes, computed on UTF-8 bytes.

Every separator is an ASCII character, so words can be cut in the encoded text: bytes from 0x80 up always belong to
a word. A word's hash is a multilinear hash of its bytes; n-gram hashes combine the hashes of consecutive words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(20240229)
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
PLACE_CODES = _random.integers(1, 2**63, 1024, dtype=np.uint64) | np.uint64(1)

#: A-Z as a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words end at white space: space, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

#: Words are runs of digits, ASCII letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

#: Bytes that begin a code point.
STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80

#: Bytes hashed at once; bounds the working memory for very long texts.
BLOCK = 1 << 20


def buffers(texts: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text; a null counts as empty."""
    for text in texts:
        yield np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_buffer()) else np.zeros(0, np.uint8)


def word_bounds(raw: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end byte (exclusive) of each word."""
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = is_word[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def hashed_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are in order, not empty and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK, "right")))
        low, high = starts[first:last], ends[first:last]
        lengths = high - low
        offsets = np.cumsum(lengths) - lengths
        places = np.arange(int(lengths.sum())) - np.repeat(offsets, lengths)
        values = BYTE_CODES[raw[places + np.repeat(low, lengths)]] * PLACE_CODES[places & 1023] + (places >> 10).astype(np.uint64)
        out[first:last] = np.add.reduceat(values, offsets)
        first = last
    return mixed(out)


def word_hashes(raw: np.ndarray, is_word: np.ndarray) -> np.ndarray:
    """Hashes of a text's words in order, with A-Z taken as a-z."""
    starts, ends = word_bounds(raw, is_word)
    return hashed_spans(LOWER[raw], starts, ends) if len(starts) else np.zeros(0, np.uint64)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n consecutive words, in order; none if there are fewer words."""
    size = len(words) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(size, n, np.uint64)
    for i in range(n):
        total += words[i : i + size] * PLACE_CODES[i % 1024] + (words[i : i + size] >> np.uint64(31))
    return mixed(total)


def signed(values: np.ndarray) -> np.ndarray:
    """The same bits as Spark's long type holds them."""
    return np.ascontiguousarray(values).view(np.int64)


def lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """A list column with one array for each row."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(x) for x in parts], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(parts) if parts else np.zeros(0), kind))


def word_lists(text: bytes, table: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, a list for each part of about ``BLOCK`` bytes that has any.

    ``table`` maps every byte to itself, to another letter or, between words, to a space.
    """
    text, start = text.translate(table), 0
    while start < len(text):
        end = text.find(b" ", start + BLOCK)
        end = end if end >= 0 else len(text)
        words = text[start:end].split()
        if words:
            yield words
        start = end
