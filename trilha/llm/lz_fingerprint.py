"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a compressor would: each phrase is the longest phrase seen before plus one
byte. Texts that compress well together share phrases, so the likeness of two texts is the Jaccard
similarity of their phrase sets, estimated from minimum hashes that make up the fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trilha.llm.words import mix

SLOTS = 64  # minimum hashes in a fingerprint, 16 bits each
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SALTS = (mix(np.arange(1, SLOTS + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)[:, None]


def phrase_hashes(text: bytes) -> np.ndarray:
    """Hashes of the text's distinct Lempel-Ziv phrases."""
    follow: dict[int, int] = {}  # (phrase << 8 | byte) to the longer phrase << 8; phrase 0 is empty
    known, phrase = follow.get, 0
    for byte in text:
        key = phrase | byte
        phrase = known(key)
        if phrase is None:
            follow[key] = len(follow) + 1 << 8
            phrase = 0
    keys = np.fromiter(follow, np.int64, len(follow))
    # A phrase's hash is scale * (hash of the phrase it extends) + shift. Jumping to ever earlier
    # phrases resolves all of them in a few rounds.
    extends = np.concatenate(([0], keys >> 8))
    shift = np.concatenate(([0], mix((keys & 0xFF).astype(np.uint64) + np.uint64(1)))).astype(np.uint64)
    scale = np.full(len(shift), _BASE)
    scale[0] = 1
    while extends.any():
        shift, scale, extends = scale * shift[extends] + shift, scale * scale[extends], extends[extends]
    return shift[1:]


def fingerprint(text: str) -> str:
    """SLOTS minimum hashes as hexadecimal text, 4 digits each; equal texts have equal fingerprints."""
    phrases = mix(phrase_hashes(text.encode())).astype(np.uint32)
    lowest = np.full(SLOTS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(phrases), 2048):
        lowest = np.minimum(lowest, (phrases[at : at + 2048] * _SALTS).min(axis=1))
    return (mix(lowest.astype(np.uint64)) >> np.uint64(48)).astype(">u2").tobytes().hex()


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """docs with, for each text column named by a key, its fingerprint in the column its value names.

    The text columns themselves are dropped. Null counts as an empty text.
    """
    kept = [f for f in docs.schema.fields if f.name not in columns]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [pa.array([fingerprint(t.as_py() or "") for t in batch[column]], pa.string()) for column in columns]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), *marks], [*(f.name for f in kept), *columns.values()])

    return docs.mapInArrow(add, T.StructType([*kept, *(T.StructField(name, T.StringType()) for name in columns.values())]))


def likeness(first: Column, second: Column) -> Column:
    """The share of equal minimum hashes of two fingerprints, 0 to 1."""
    places = F.sequence(F.lit(1), F.lit(4 * SLOTS), F.lit(4))
    same = F.filter(places, lambda at: F.substr(first, at, F.lit(4)) == F.substr(second, at, F.lit(4)))
    return F.size(same) / F.lit(float(SLOTS))
