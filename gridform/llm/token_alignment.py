"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut the bytes of a text into ranges.  Each token looks up the
token of the other side that covers its start, which pandas' ``merge_asof`` does
for a whole batch; both directions together give every overlap.  Where two
ranges end together, a group of tokens ends that stand for the same bytes, and
the tokens at its end are linked.

How often two tokens are linked in the corpus tells regular counterparts from
chance.  Links are counted per document first, so a frequent pair costs a row
per document at most before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridform.llm.bpe import byte_bpe
from gridform.llm.tables import attachable, stored
from gridform.llm.token_counts import SPACE

BATCH_CHARS = 1 << 20
ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_overlaps long, n_groups long, groups string, "
           "pairs array<long>, times array<long>")
SIDE = 32
"""Bits for a token's id in a pair of ids."""


class Aligner:
    """Token ids and token bytes of a byte-level BPE (A) and a SentencePiece model (B)."""

    def __init__(self, ranks: bytes, definition: str, pieces: bytes):
        self.bpe = byte_bpe(ranks, definition)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        ids = range(self.model.get_piece_size())
        names = map(self.model.id_to_piece, ids)
        self.b = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace(SPACE, " ").encode()
                  for i, name in zip(ids, names)]
        self.a = self.bpe.tokens
        self.sizes = [np.array(list(map(len, side))) for side in (self.a, self.b)]
        self.most = max(len(self.a), len(self.b))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.most)]

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides; none for texts that a side does not give back as they are."""
        both = [], []
        for text, b in zip(texts, self.model.encode([text or "" for text in texts], num_threads=1)):
            a = np.frombuffer(self.bpe.encode(f" {text}", added=False), np.uint32).tolist() if text else []
            whole = f" {text}".encode()
            same = text and b"".join(map(self.a.__getitem__, a)) == whole == b"".join(map(self.b.__getitem__, b))
            for side, ids in zip(both, (a, b)):
                side.append(np.array(ids if same else [], np.int64))
        return both

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        """Counts, groups and linked pairs of each text, without its ids."""
        both = self.encode(texts)
        frames, counts = [], []
        for side, sizes in zip(both, self.sizes):
            count = np.array(list(map(len, side)))
            ids = np.concatenate(side)
            end = np.cumsum(sizes[ids])
            frames.append(pd.DataFrame({"doc": np.repeat(np.arange(len(texts)), count), "start": end - sizes[ids], "end": end,
                                        "id": ids, "at": np.arange(len(ids))}))
            counts.append(count)
        a, b = frames
        overlaps = covering(a, b)
        linked = overlaps[a.end.values[overlaps.a] == b.end.values[overlaps.b]]
        groups = self._written(a, b, linked, counts[0] + counts[1])
        # Pairs are counted within each text; the text's number goes in front.
        link_doc = a.doc.values[linked.a]
        pair = (b.id.values[linked.b] << SIDE) | a.id.values[linked.a]
        order = np.lexsort((pair, link_doc))
        link_doc, pair = link_doc[order], pair[order]
        new = np.flatnonzero(np.diff(link_doc, prepend=-1).astype(bool) | np.diff(pair, prepend=-1).astype(bool))
        offsets = pa.array(np.searchsorted(link_doc[new], np.arange(len(texts) + 1)), pa.int32())
        lists = lambda values: pa.ListArray.from_arrays(offsets, pa.array(values, pa.int64()))
        total = lambda doc: pa.array(np.bincount(doc, minlength=len(texts)), pa.int64())
        return pa.RecordBatch.from_arrays(
            [*(pa.array(count, pa.int64()) for count in counts), total(a.doc.values[overlaps.a]), total(link_doc), pa.array(groups),
             lists(pair[new]), lists(np.diff(new, append=len(pair)))],
            ["n_a", "n_b", "n_overlaps", "n_groups", "groups", "pairs", "times"])

    def _written(self, a: pd.DataFrame, b: pd.DataFrame, linked: pd.DataFrame, sizes: np.ndarray) -> list[str]:
        """Each text's groups: ids of A, a bar, ids of B; a semicolon between groups."""
        last_a, last_b = np.sort(linked.a.values), np.sort(linked.b.values)
        mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark_a[last_a], mark_b[last_b] = 1, 2
        # A token stands behind its own side's earlier ones and the other side's earlier groups.
        codes = np.empty(len(a) + len(b), np.int64)
        codes[a["at"].values + np.concatenate([[0], last_b + 1])[np.searchsorted(last_a, a["at"].values)]] = a.id.values + mark_a * self.most
        codes[b["at"].values + (last_a + 1)[np.searchsorted(last_b, b["at"].values)]] = b.id.values + mark_b * self.most
        ends = np.cumsum(sizes)
        return ["".join(map(self.written.__getitem__, codes[end - size : end].tolist()))[:-1] for size, end in zip(sizes, ends)]


def covering(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Rows ``a`` and ``b`` of all tokens that share bytes of a text (``doc``)."""
    look_up = lambda x, y: pd.merge_asof(x[["doc", "start", "at"]], y[["doc", "start", "at"]], on="start", by="doc", suffixes=("", "_covering"))
    forth, back = look_up(a, b), look_up(b, a)
    # Tokens that start together find each other twice.
    back = back[a.start.values[back.at_covering.values] < back.start.values]
    return pd.DataFrame({"a": np.concatenate([forth["at"], back.at_covering]), "b": np.concatenate([forth.at_covering, back["at"]])})


@lru_cache(maxsize=1)
def aligner(ranks: bytes, definition: str, pieces: bytes) -> Aligner:
    """The aligner of three files' contents, kept by a worker between its tasks."""
    return Aligner(ranks, definition, pieces)


def align_tokens(docs: DataFrame, rank_file: str, tokenizer_file: str, piece_file: str) -> DataFrame:
    """One row per document: its id, the tokens of both sides (``n_a``, ``n_b``), their
    overlaps, and the ``groups`` that stand for the same bytes, as ``a1,a2|b1;a3|b2,b3``
    with the ids of both sides.  ``pairs`` holds the linked ids (B's in the upper
    half) and ``times`` how often the text links them; ``row`` numbers the rows.

    A space precedes every text.  Strings of special tokens are ordinary text.
    Null and empty texts, and those whose tokens do not give the text back, have
    no tokens.  Texts are taken whole, with memory in proportion to the longest.
    Repeated rows are aligned one by one; other columns are ignored.
    """
    content = []
    for path in (rank_file, tokenizer_file, piece_file):
        with open(path, "rb") as file:
            content.append(file.read())
    content[1] = content[1].decode()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, row = aligner(*content), TaskContext.get().partitionId() << 36
        for batch in batches:
            texts, first, chars = batch.column(1).to_pylist(), 0, 0
            for end, text in enumerate(texts, 1):
                chars += len(text or "")
                if chars >= BATCH_CHARS or end == len(texts):
                    found = tool.align(texts[first:end])
                    rows = pa.array(np.arange(row, row + end - first))
                    yield pa.RecordBatch.from_arrays([rows, batch.column(0).slice(first, end - first), *found.columns],
                                                     ["row", "doc_id", *found.schema.names])
                    row, first, chars = row + end - first, end, 0

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, its ``count`` of links in the corpus, and whether it is the ``best``
    of its B token: no other A token is linked with that one more often."""
    counts = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link")).groupBy(
        F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("count"))
    same_b = Window.partitionBy(F.shiftright("pair", SIDE))
    return counts.withColumn("best", F.col("count") == F.max("count").over(same_b))


def judge_links(aligned: DataFrame) -> DataFrame:
    """The rows of :func:`align_tokens`, with a digest in place of their groups, and
    with ``n_links``, ``n_best`` (links that are the best of their B token in the
    corpus) and ``count_sum`` (the corpus counts of all links)."""
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    rows = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-documents")
    counts = attachable(stored(link_counts(rows), "token-links"))
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    times = F.col("link.times")
    judged = links.join(counts, F.col("link.pairs") == F.col("pair")).groupBy("row").agg(
        F.sum(times).alias("n_links"), F.sum(F.when(F.col("best"), times).otherwise(0)).alias("n_best"),
        F.sum(times * F.col("count")).alias("count_sum"))
    return rows.drop("pairs", "times").join(judged, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"]).drop("row")
