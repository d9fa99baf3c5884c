"""Hashed word shingles of texts.

A shingle is a run of :data:`WIDTH` words, lower-cased (A-Z only). Words are hashed once
per task and combined into 64-bit shingle hashes with whole-array arithmetic; hashes
depend on the words alone, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

import numpy as np
import xxhash

WIDTH = 5

#: Distinct words whose hashes one task keeps; a full table starts anew.
TABLE_WORDS = 250_000

_FACTORS = np.random.default_rng(5).integers(1, 2**63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with their bits spread (a bijection of 64-bit integers)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class WordHashes:
    """Hashes of a text's words."""

    def __init__(self) -> None:
        self._table: dict[bytes, int] = {}

    def __call__(self, text: bytes) -> np.ndarray:
        words = text.lower().split()
        table = self._table
        if new := set(words).difference(table):
            if len(table) + len(new) > TABLE_WORDS:
                table.clear()
                new = set(words)
            table.update((w, xxhash.xxh3_64_intdigest(w)) for w in new)
        return np.fromiter(map(table.__getitem__, words), dtype=np.uint64, count=len(words))


def ngram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; none if there are fewer."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:count] * _FACTORS[0]
    for i in range(1, width):
        total += words[i : i + count] * _FACTORS[i % 64]
    return mixed(total)


def shingle_set(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct shingles; a shorter text is one shingle, an empty one has none."""
    if len(words) == 0:
        return np.zeros(0, dtype=np.uint64)
    if len(words) < width:
        return mixed(np.array([np.sum(words * _FACTORS[: len(words)]) + np.uint64(len(words))], dtype=np.uint64))
    return np.unique(ngram_hashes(words, width))
