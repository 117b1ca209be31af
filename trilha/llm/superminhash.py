"""SuperMinHash signatures of sets of 64-bit element hashes.

Every element visits the signature's slots in its own random order and brings a value that
grows with each visit: visit j offers j plus a fraction. A slot keeps the smallest value
offered. Because an element never offers two low values to one slot, the slots are
negatively correlated and estimate Jaccard similarity with less variance than independent
minima. Once every slot holds a value below j, later visits cannot change anything, so
sets much larger than the signature need only one or two visits.
"""

from __future__ import annotations

import numpy as np

from trilha.llm.words import mix

_STEP = 0xD1342543DE82EF95
EMPTY = np.uint32(0xFFFFFFFF)


def superminhash(elements: np.ndarray, slots: int) -> np.ndarray:
    """The signature (uint32 per slot, at most 256 slots) of distinct elements; all EMPTY for an empty set."""
    signature = np.full(slots, EMPTY, np.uint32)
    if len(elements) == 0:
        return signature
    picks: list[np.ndarray] = []
    for visit in range(slots):
        bits = mix(elements + np.uint64(visit * _STEP & 0xFFFFFFFFFFFFFFFF))
        pick = ((bits >> np.uint64(32)) * np.uint64(slots - visit) >> np.uint64(32)).astype(np.int64) + visit
        value = (bits & np.uint64(0xFFFFFF)).astype(np.uint32) | np.uint32(visit << 24)
        slot = pick
        for earlier in range(visit - 1, -1, -1):  # undo the shuffle's swaps to see which slot lies there
            slot = np.where(slot == picks[earlier], earlier, slot)
        picks.append(pick)
        np.minimum.at(signature, slot, value)
        if signature.max() < (visit + 1) << 24:
            break
    return signature
