"""Words and shingles of Arrow text batches as 64-bit hashes.

A word is a run of bytes other than space and \\x09-\\x0D; A-Z count as a-z. Words are hashed
with array operations over the batch's bytes, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 20  # bytes hashed at a time; bounds memory for any text length
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = _byte_codes()
_LENGTH = np.uint64(15)  # the lowest bits of a word's hash hold its length in bytes, up to 15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SEGMENT_BYTES)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The batch's UTF-8 bytes and the offset of each text in them; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


_BYTES = np.arange(256)
WORD = (_BYTES != 0x20) & ((_BYTES < 0x09) | (_BYTES > 0x0D))
LETTERS = (_BYTES >= 0x80) | (((_BYTES | 0x20) >= ord("a")) & ((_BYTES | 0x20) <= ord("z")))


def hash_words(texts: pa.Array, characters: np.ndarray = WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more than texts).

    characters says which bytes belong to words: WORD, or LETTERS for words without
    ASCII digits and punctuation.
    """
    data, offsets = text_bytes(texts)
    inside = characters[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    gaps = np.flatnonzero(~inside)
    nearest = np.searchsorted(gaps, starts)
    ends = np.append(gaps, len(data))[nearest]
    ends = np.minimum(ends, offsets[np.searchsorted(offsets, starts, side="right")])
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, base + SEGMENT_BYTES, side="right")))
        part = data[base : ends[upto - 1]]
        powers, inverses = _powers_upto(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * powers[:-1], out=sums[1:])
        s, e = starts[at:upto] - base, ends[at:upto] - base
        hashes[at:upto] = mix((sums[e] - sums[s]) * inverses[s]) & ~_LENGTH | np.minimum(e - s, 15).astype(np.uint64)
        at = upto
    return hashes, np.searchsorted(starts, offsets)


_WEIGHTS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words; fewer words make one shingle, none make none."""
    n = len(words)
    if n == 0:
        return words
    width = min(size, n)
    total = words[: n - width + 1] * _WEIGHTS[0]
    for i in range(1, width):
        total = total + words[i : n - width + 1 + i] * _WEIGHTS[i]
    return np.unique(mix(total + np.uint64(width)))


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough for whole-batch arrays."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    words, at = hash_words(texts)
    for i in range(len(texts)):
        yield shingle_set(words[at[i] : at[i + 1]], size)
