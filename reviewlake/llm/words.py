"""Words and word shingles of texts, as 64-bit hashes, for Arrow-batched functions.

A word is a run of characters other than ASCII white space; A-Z are lower-cased.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
     0x85EBCA77C2B2AE63],
    dtype=np.uint64,
)


class WordHashes(dict):
    """Hash of each word, remembered for words seen before (``LIMIT`` at most)."""

    LIMIT = 100_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads them evenly."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: str | None, memo: WordHashes) -> np.ndarray:
    """Hashes of the text's five-word shingles in text order.

    A text of one to four words gives one hash of all its words; a text without words none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    n = len(words)
    if n == 0:
        return np.empty(0, dtype=np.uint64)
    if n < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=n)], dtype=np.uint64)
    hashes = np.fromiter(map(memo.__getitem__, words), dtype=np.uint64, count=n)
    with np.errstate(over="ignore"):
        total = np.zeros(n - SHINGLE_WORDS + 1, dtype=np.uint64)
        for k, factor in enumerate(_MULTIPLIERS):
            total += hashes[k : k + len(total)] * factor
    return mixed(total)
