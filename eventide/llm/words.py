"""Words and word shingles of texts as 64-bit hashes.

Words are runs of characters other than ASCII white space, with A-Z in lower
case. A shingle is a run of consecutive words; a text with fewer words than a
shingle has its whole word sequence as its only one.
"""

from __future__ import annotations

import numpy as np
import xxhash

from eventide.llm.batches import kept_by_worker

# Words whose hashes a worker remembers before it starts again.
REMEMBERED_WORDS = 500_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def word_hashes(text: str) -> np.ndarray:
    """The hash of each word of ``text``, in order."""
    known = kept_by_worker("word_hashes", _WordHashes)
    words = text.encode().lower().split()  # on bytes both treat ASCII only
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    values = (values ^ (values >> _SHIFT)) * _STEP
    return values ^ (values >> _SHIFT)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words, as sorted hashes."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = mix(out + words[k:k + count])
    return np.unique(out)
