"""Whole Arrow text columns as byte arrays, for work on all texts of a batch at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column, and the offsets at which its texts begin and
    end.  Null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_starts(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> np.ndarray:
    """Marks the bytes that begin a word: bytes of the class ``in_word`` (a table
    over all bytes) behind another class or at the start of a text."""
    inside = in_word[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[begins] = inside[begins]
    return starts
