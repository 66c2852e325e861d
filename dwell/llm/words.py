"""Hashes of words and of word n-grams."""

from __future__ import annotations

import re

import numpy as np
import xxhash

_WORD = re.compile(r"\w+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit sums over all bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` words; fewer words than ``n`` give none."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for place in range(n):
        total = total * _MIX + hashes[place:place + count]
    return mix(total)


def shingles(text: str | None, n: int) -> np.ndarray:
    """The distinct hashes of ``n`` consecutive lower-case words, sorted.

    A text of one to ``n - 1`` words is one shingle; a text without words has none.
    """
    hashes = word_hashes(_WORD.findall((text or "").lower()))
    return np.unique(ngram_hashes(hashes, min(n, len(hashes)))) if len(hashes) else hashes
