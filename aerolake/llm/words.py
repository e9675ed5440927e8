"""Words of a text, their 64-bit hashes, and hashes of word windows."""

from __future__ import annotations

import numpy as np
import xxhash

STEP = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hash per word, remembered for the words seen last."""

    LIMIT = 400_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def spaced_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return text.lower().split() if text else []


def hashed(words: list[bytes], known: WordHashes) -> np.ndarray:
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values. Sorting whole numbers takes a twentieth of the time of ``np.unique``, which hashes them."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all windows of ``size`` words.

    Fewer words than that make one window; no words make none.
    """
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    mixed = words[:count].copy()
    for at in range(1, size):
        mixed *= STEP
        mixed += words[at:at + count]
    return distinct(mixed)
