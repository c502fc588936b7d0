"""Ranked search of all documents for many items at once.

Items share terms, and sets of terms.  The sets that several items share are
mined into a graph of sums: each node adds two others, terms at the bottom.  For a
batch of documents every node is computed once, however many items use it, and
an item's scores are the sum of its last few nodes.

Items are worked off in blocks of bounded size.  The documents' statistics cover
the whole table; a document leaves its task only as a candidate for the best.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridform.llm.tables import stored

ITEMS, ITEM_BYTES = 2000, 16 << 20
MINED = 2000
"""Nodes among which shared pairs are looked for, those of the most items first.
More of them save sums; the scores stay the same."""
SUM_BYTES = 32 << 20
PIECE_BYTES = 1 << 20
POSTINGS = "doc_id long, n long, terms array<int>, counts array<int>"

# Capital ASCII letters become small; bytes that are no letter or digit become spaces.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a whole text in order, in lists of about a million bytes."""
    plain, start = (text or b"").translate(TERM_BYTES), 0
    while start < len(plain):
        end = plain.find(b" ", start + PIECE_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


@dataclass(frozen=True)
class SharedSums:
    """Sums of term scores.  Node ``i`` is a term below ``size``; the others are
    made level by level, each from two nodes of the levels below."""

    size: int
    levels: list[tuple[np.ndarray, np.ndarray]]
    parts: np.ndarray
    """The nodes that make up the items, item by item."""
    firsts: np.ndarray

    @property
    def nodes(self) -> int:
        return self.size + sum(len(left) for left, _ in self.levels)

    def totals(self, scores: np.ndarray) -> np.ndarray:
        """Items' totals; ``scores`` has a row per node, filled for the terms."""
        at = self.size
        for left, right in self.levels:
            np.add(scores[left], scores[right], out=scores[at : at + len(left)])
            at += len(left)
        return np.add.reduceat(scores[self.parts], self.firsts, axis=0)


def share_sums(items: list[set[int]], size: int) -> SharedSums:
    """The graph for items given as non-empty sets of terms below ``size``.

    The pair of nodes that most items have in common becomes a node of its own
    and takes their place in these items, until no two items share a pair.
    """
    holders: dict[int, int] = Counter()
    for i, item in enumerate(items):
        for term in item:
            holders[term] |= 1 << i
    common = lambda a, b: (holders[a] & holders[b]).bit_count()
    mined = sorted((n for n in holders if holders[n].bit_count() > 1), key=lambda n: (-holders[n].bit_count(), n))[:MINED]
    pairs = [(-n, a, b) for i, a in enumerate(mined) for b in mined[:i] if (n := common(a, b)) > 1]
    heapq.heapify(pairs)
    made: list[tuple[int, int]] = []
    while pairs:
        expected, a, b = heapq.heappop(pairs)
        if (n := common(a, b)) < 2:
            continue
        if n != -expected:
            heapq.heappush(pairs, (-n, a, b))
            continue
        both, node = holders[a] & holders[b], size + len(made)
        made.append((a, b))
        holders[a], holders[b], holders[node] = holders[a] ^ both, holders[b] ^ both, both
        mined = [other for other in mined if holders[other].bit_count() > 1]
        for other in mined:
            if (n := common(other, node)) > 1:
                heapq.heappush(pairs, (-n, other, node))
        mined.append(node)

    level = dict.fromkeys(range(size), 0)
    for node, (a, b) in enumerate(made, size):
        level[node] = 1 + max(level[a], level[b])
    order = sorted(range(size, size + len(made)), key=level.get)
    place = dict(zip(range(size), range(size))) | {node: at for at, node in enumerate(order, size)}
    levels = []
    for height in range(1, max(level.values(), default=0) + 1):
        added = [made[node - size] for node in order if level[node] == height]
        levels.append(tuple(np.array([place[pair[side]] for pair in added]) for side in (0, 1)))
    parts: list[list[int]] = [[] for _ in items]
    for node, held in holders.items():
        while held:
            lowest = held & -held
            parts[lowest.bit_length() - 1].append(place[node])
            held ^= lowest
    lengths = [len(p) for p in parts]
    return SharedSums(size, levels, np.array([n for p in parts for n in p], int), np.cumsum([0, *lengths[:-1]]))


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms) and the numbered terms with their counts, for
    every document that has terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths, found = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n, tally = 0, Counter()
                for part in terms(text.as_py()):
                    n += len(part)
                    tally.update(filter(None, map(numbers.get, part)))
                if n:
                    ids.append(doc_id)
                    lengths.append(n)
                    found.append(tally)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array([list(t) for t in found], pa.list_(pa.int32())),
                 pa.array([list(t.values()) for t in found], pa.list_(pa.int32()))], ["doc_id", "n", "terms", "counts"])

    return docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(count, POSTINGS)


class Best:
    """The ``k`` highest scores of each item, equal ones by the smaller id."""

    def __init__(self, items: int, k: int):
        self.k, self.worst = k, np.ones(items, np.int64)
        self.item, self.score, self.doc_id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, totals: np.ndarray, ids: np.ndarray) -> None:
        item, doc = np.nonzero(totals >= self.worst[:, None])
        item, score, doc_id = (np.concatenate(pair) for pair in (
            (self.item, item), (self.score, totals[item, doc]), (self.doc_id, ids[doc])))
        order = np.lexsort((doc_id, -score, item))
        place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        order, place = order[place < self.k], place[place < self.k]
        self.item, self.score, self.doc_id = item[order], score[order], doc_id[order]
        full = place == self.k - 1
        self.worst[self.item[full]] = self.score[full]


def _rank(postings: DataFrame, sums: SharedSums, weights: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """Each task's best documents for the items of ``sums``."""
    step = max(16, SUM_BYTES // (8 * sums.nodes))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(sums.firsts), k)
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                n, lists = part.column(1).to_numpy(), part.column(2)
                doc = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
                term, tf = lists.flatten().to_numpy() - 1, part.column(3).flatten().to_numpy().astype(np.int64)
                normal = 10 + 90 * n * documents // length
                scores = np.zeros((sums.nodes, len(part)), np.int64)
                scores[term, doc] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * normal[doc]))
                best.add(sums.totals(scores), part.column(0).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (best.item, best.doc_id, best.score)], ["item", "doc_id", "score"])

    return postings.mapInArrow(rank, "item long, doc_id long, score long")


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame | None:
    """The search for a block of items small enough to plan in one place."""
    wanted: dict = {}
    for item_id, text in items.collect():
        wanted.setdefault(item_id, set()).update(*terms(text))
    wanted = {item_id: found for item_id, found in wanted.items() if found}
    numbers = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())), 1)}
    if not numbers:
        return None
    postings = stored(_postings(docs, numbers), "search-postings")
    documents, length = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [floor(1000 * log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in numbers.values()]
    sums = share_sums([{numbers[term] - 1 for term in found} for found in wanted.values()], len(numbers))
    ranked = _rank(postings, sums, np.array(weights, np.int64), documents, max(length, 1), k)
    names = docs.sparkSession.createDataFrame(list(enumerate(wanted)), f"item long, item_id {items.schema[0].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that suit each item of ``items``
    (item_id, text) best: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    A rare term weighs more than a frequent one, further occurrences of a term
    add ever less, and long documents need more of them.  Scores are whole
    numbers above 0; equal ones go by the smaller ``doc_id``.  Only ASCII letters
    are lower-cased.  Null and empty texts have no terms, items without terms no
    rows; an empty table gives none.  Texts of any length are counted whole.
    Repeated documents are ranked one by one; those without a ``doc_id`` are left out.  Rows under one ``item_id`` are one
    item with the terms of all.  Other columns are ignored.
    """
    items = items.select("item_id", F.col("text").cast("binary").alias("text"))
    rows, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-rows // ITEMS), -(-size // ITEM_BYTES))
    block = lambda i: items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i)
    found = [part for i in range(blocks) if (part := _search_block(docs, block(i), k)) is not None]
    if not found:
        return items.limit(0).select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
