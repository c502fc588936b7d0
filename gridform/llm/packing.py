"""Packing token documents into training sequences of equal attention cost.

A task reads its partition's documents in windows of a few million tokens and
packs each window by itself: no shuffle, bounded memory, and the same result
when a lost task runs again.  Documents go in order of falling length to the
sequence with the lowest cost so far that has room for them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.llm.bpe import byte_bpe

LENGTH = 1024
WINDOW_TOKENS = 4_000_000
PADDING = 0.05
"""Share of the shared sequences that may be added so that documents stay whole."""
END_OF_TEXT = 0
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def attention_cost(length: int, linear: float = 1.0, quadratic: float = 1.0 / LENGTH) -> float:
    """Cost of attending within one piece: its tokens, and their pairs."""
    return linear * length + quadratic * length * length


def balance(lengths: list[int], names: list, capacity: int = LENGTH, padding: float = PADDING) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` for documents of the
    given lengths and names.

    A document longer than a sequence fills whole ones; its rest, like a shorter
    document, stays in one piece wherever a sequence has room for it.  Documents
    of one name, copies of each other, go to different sequences.  What fits
    nowhere opens a new sequence, up to a share of ``padding`` above the least
    number; beyond that it is cut.
    """
    sequence, rest = 0, []
    for doc, length in enumerate(lengths):
        full = length // capacity
        for k in range(full):
            yield doc, k * capacity, capacity, sequence, 0
            sequence += 1
        if length > full * capacity:
            rest.append((length - full * capacity, doc, full * capacity))
    least = -(-sum(length for length, _, _ in rest) // capacity)
    room = np.full(least + int(least * padding), capacity)
    cost, opened = np.zeros(len(room)), least
    holders: dict = defaultdict(list)
    for length, doc, start in sorted(rest, key=lambda piece: (-piece[0], piece[1])):
        while length:
            open_cost = np.where(room[:opened] >= length, cost[:opened], np.inf)
            open_cost[holders[names[doc]]] = np.inf
            at = int(open_cost.argmin()) if opened else 0
            if not opened or open_cost[at] == np.inf:
                if opened < len(room):
                    at, opened = opened, opened + 1
                else:  # cut: the emptiest sequence takes what it can
                    at = int(room.argmax())
            taken = min(length, int(room[at]))
            yield doc, start, taken, sequence + at, capacity - int(room[at])
            holders[names[doc]].append(at)
            room[at] -= taken
            cost[at] += attention_cost(taken)
            start, length = start + taken, length - taken


def _packer(ranks: bytes, definition: str, capacity: int, padding: float):
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = byte_bpe(ranks, definition), END_OF_TEXT.to_bytes(4, "little")
        next_sequence = TaskContext.get().partitionId() << 36
        window: list[tuple[int | None, bytes]] = []

        def flush() -> pa.RecordBatch:
            nonlocal next_sequence
            rows, last = [], -1
            for doc, start, length, sequence, offset in balance([len(ids) // 4 for _, ids in window], [name for name, _ in window], capacity, padding):
                doc_id, ids = window[doc]
                piece = memoryview(ids)[4 * start : 4 * (start + length)]
                rows.append((doc_id, start, length, crc32(piece), len(ids) // 4, next_sequence + sequence, offset))
                last = max(last, sequence)
            next_sequence += last + 1
            window.clear()
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names)

        tokens = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                window.append((doc_id, ids))
                tokens += len(ids) // 4
                if tokens >= WINDOW_TOKENS:
                    yield flush()
                    tokens = 0
        if window:
            yield flush()

    return pack


def pack_documents(docs: DataFrame, rank_file: str, tokenizer_file: str, capacity: int = LENGTH,
                   padding: float = PADDING) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``capacity`` tokens.

    A document that fits a sequence stays in one piece as far as ``padding`` allows;
    0 asks for the fewest sequences.  Its tokens are its byte-level BPE ids and a
    closing id 0; a null or empty text has only that.  Repeated rows are packed once each.  ``rank_file``
    (the vocabulary) and ``tokenizer_file`` (the tokenizer's JSON) are read where
    this is called and sent to the tasks.  Needs ``doc_id`` and ``text``; other
    columns are ignored.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_packer(ranks, definition, capacity, padding), SCHEMA)
