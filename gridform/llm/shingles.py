"""Hashed five-word shingles and MinHash signatures of Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gridform.llm.byte_text import text_bytes, word_starts

WORDS = 5
PART_BYTES = 2 << 20
IN_WORD = np.ones(256, bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


# A hash value for each byte; capital ASCII letters count as small ones.
BYTES = constants(256, 1)
BYTES[65:91] = BYTES[97:123]
BYTES[~IN_WORD] = 0
PLACES = constants(WORDS, 2)
BASE = constants(1, 3)[0]


def _sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    starts = word_starts(data, offsets, IN_WORD)
    at = np.flatnonzero(starts)
    if len(at):
        in_word = np.arange(len(data)) - at[np.maximum(np.cumsum(starts) - 1, 0)]
        in_word[: at[0]] = 0
        powers = np.cumprod(np.full(int(in_word.max()) + 1, BASE))
        words = mixed(np.add.reduceat(BYTES[data] * powers[in_word], at))
        shingles = sum(words[k : len(words) - WORDS + 1 + k] * PLACES[k] for k in range(WORDS)) if len(words) >= WORDS else words[:0]
        shingles = mixed(shingles)
    bounds = np.searchsorted(at, offsets)
    for first, end in zip(bounds[:-1], bounds[1:]):
        if end - first >= WORDS:
            yield np.unique(shingles[first : end - WORDS + 1])
        elif end > first:
            yield mixed((words[first:end] * PLACES[: end - first]).sum(keepdims=True))
        else:
            yield np.zeros(0, np.uint64)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.  A text of one to four
    words is a single shingle; one without words, or null, has none."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PART_BYTES, side="right")) - 1)
        yield from _sets(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
        first = end


def minhash(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each factor the least product with any shingle."""
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 512):
        np.minimum(least, (shingles[start : start + 512, None] * factors).min(axis=0), out=least)
    return least
