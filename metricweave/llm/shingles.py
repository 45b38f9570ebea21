"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                     0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], dtype=np.uint64)


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * _FACTORS[4]
    values = (values ^ (values >> np.uint64(32))) * _FACTORS[4]
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``length`` words.

    A text with fewer words is one shingle, a text without words has none."""
    found = words(text)
    if not found:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    span = min(length, len(found))
    total = np.full(len(found) - span + 1, span, dtype=np.uint64)
    for k in range(span):
        total = mixed(total + hashes[k:len(found) - span + 1 + k] * _FACTORS[k % len(_FACTORS)])
    return np.unique(total)
