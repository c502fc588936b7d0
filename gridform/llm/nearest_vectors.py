"""The nearest vectors by cosine, from a matrix join in blocks.

Queries and candidates are cut into blocks of bounded size, and every block of
queries meets every block of candidates in a task of its own.  There the unit
vectors are rounded to eight bits.  Products of these codes give all cosines of a
tile within a known error, so only pairs that may still be among the best are
computed in full precision; a heap for each query keeps the best of them.  The
bound is never crossed by a pair that belongs to the result: the search is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridform.llm.tables import stored

QUERY_BYTES, BLOCK_BYTES = 8 << 20, 2 << 20
TILE = (1024, 4096)
EXACT_DIMENSIONS = 1024
"""Dimensions whose products of codes single floats add up without rounding."""
PAIRS = 1 << 18
ROWS = "vec_id long, is_query boolean, vector binary, width int"
FOUND = "query_id long, query long, vec_id long, score double"


def _usable(vectors: DataFrame) -> DataFrame:
    """The vectors as bytes, without those that have no direction."""
    single = vectors.schema["vector"].dataType.simpleString() == "array<float>"

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            values, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            values = values.astype(np.float32 if single else np.float64, copy=False)
            rows = [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            keep = np.array([v is True and row.any() and np.isfinite(row).all()
                             for v, row in zip(lists.is_valid().to_pylist(), rows)], bool)
            rows = [row for row, kept in zip(rows, keep) if kept]
            ids, queries = (batch.column(i).filter(pa.array(keep)) for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [ids, queries, pa.array([row.tobytes() for row in rows], pa.binary()), pa.array(map(len, rows), pa.int32())],
                ["vec_id", "is_query", "vector", "width"])

    vector = F.col("vector") if single else F.col("vector").cast("array<double>")
    return vectors.filter("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("long"), F.coalesce("is_query", F.lit(False)).alias("is_query"), vector).mapInArrow(usable, ROWS)


class Block:
    """Vectors in full precision, and their directions in eight bits."""

    def __init__(self, rows: pd.DataFrame, width: int, kind: type):
        self.ids = rows.vec_id.values
        full = np.zeros((len(rows), width))
        for row, vector in zip(full, rows.vector):
            row[: len(vector) // np.dtype(kind).itemsize] = np.frombuffer(vector, kind)
        # Powers of two leave the cosine as it is, and squares within range.
        full = np.ldexp(full, -np.frexp(np.abs(full).max(axis=1, keepdims=True))[1])
        self.by_dimension = np.ascontiguousarray(full.T)
        self.norms = np.sqrt(self.products(np.arange(len(rows)), self, np.arange(len(rows))))
        unit = full / self.norms[:, None]
        self.scale = np.abs(unit).max(axis=1) / 127
        self.codes = np.rint(unit / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(unit - self.codes * self.scale[:, None], axis=1)

    def products(self, own: np.ndarray, other: Block, theirs: np.ndarray) -> np.ndarray:
        """Inner products of pairs, summed in the order of the dimensions."""
        total = np.zeros(len(own))
        for mine, yours in zip(self.by_dimension, other.by_dimension):
            total += mine[own] * yours[theirs]
        return total


def code_cosines(a: Block, b: Block, rows: slice, columns: slice) -> tuple[np.ndarray, np.ndarray]:
    """Cosines of a tile from the codes, and the most by which each may be off."""
    products = sum(
        a.codes[rows, d : d + EXACT_DIMENSIONS].astype(np.float32) @ b.codes[columns, d : d + EXACT_DIMENSIONS].astype(np.float32).T
        for d in range(0, a.codes.shape[1], EXACT_DIMENSIONS))
    left, right = a.error[rows, None], b.error[columns]
    return products * a.scale[rows, None] * b.scale[columns], left + right + left * right + 1e-6


def search(queries: Block, candidates: Block, k: int) -> list[list[tuple[float, int]]]:
    """For each query a heap of its best cosines, with the negated ids."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
    worst = np.full(len(heaps), -np.inf)
    for top in range(0, len(heaps), TILE[0]):
        rows = slice(top, top + TILE[0])
        for left in range(0, len(candidates.ids), TILE[1]):
            columns = slice(left, left + TILE[1])
            cosines, off = code_cosines(queries, candidates, rows, columns)
            cosines[queries.ids[rows, None] == candidates.ids[columns]] = -np.inf
            needed = worst[rows]
            if cosines.shape[1] >= k:
                needed = np.maximum(needed, np.partition(cosines - off, -k, axis=1)[:, -k])
            q, c = np.nonzero((cosines + off >= needed[:, None]) & (cosines > -np.inf))
            for start in range(0, len(q), PAIRS):
                _keep(heaps, worst, k, queries, q[start : start + PAIRS] + top, candidates, c[start : start + PAIRS] + left)
    return heaps


def _keep(heaps: list, worst: np.ndarray, k: int, queries: Block, q: np.ndarray, candidates: Block, c: np.ndarray) -> None:
    """Puts pairs, recomputed in full precision, into their queries' heaps."""
    score = queries.products(q, candidates, c) / (queries.norms[q] * candidates.norms[c])
    open_pairs = score >= worst[q]
    q, c, score = q[open_pairs], c[open_pairs], score[open_pairs]
    best = np.lexsort((candidates.ids[c], -score, q))
    q, c, score = q[best], c[best], score[best]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    for i in np.flatnonzero(place < k):
        heap, pair = heaps[q[i]], (float(score[i]), -int(candidates.ids[c[i]]))
        heapq.heappush(heap, pair) if len(heap) < k else heapq.heappushpop(heap, pair)
        if len(heap) == k:
            worst[q[i]] = heap[0][0]


def nearest(vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest cosine for each query row.

    ``vectors`` has ``vec_id``, ``vector`` (an array of numbers) and ``is_query``; other
    columns are ignored.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    ties by the smaller id; no rows for an empty table.  Rows without an id take no
    part, nor do vectors that are null, empty, zero or hold a null or non-finite
    component.  Shorter vectors are filled up with zeros.  Repeated rows count
    once; different vectors under one id are searched, and found, one by one.  A
    query never finds a row of its own id.
    """
    rows = stored(_usable(vectors).distinct(), "vector-rows")
    kind = np.float32 if vectors.schema["vector"].dataType.simpleString() == "array<float>" else np.float64
    total, queries, width = rows.agg(F.count("*"), F.count_if("is_query"), F.coalesce(F.max("width"), F.lit(1))).first()
    blocks = max(1, -(-total * width * 8 // BLOCK_BYTES))
    parts = max(1, -(-queries * width * 8 // QUERY_BYTES))

    # Of equal vectors no query needs more than the first k besides its own.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    candidates = rows.withColumn("place", F.row_number().over(equal)).filter(F.col("place") <= k + 1)
    # Both sides number their blocks as int: Spark hashes equal numbers of other types apart.
    dealt = lambda seed, n: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.filter("is_query").select("vec_id", "vector", F.xxhash64("vector").alias("query"), dealt(1, parts).alias("part"), every(blocks).alias("block"))
    right = candidates.select("vec_id", "vector", every(parts).alias("part"), dealt(2, blocks).alias("block"))

    def meet(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if own.empty or others.empty:
            return pd.DataFrame({"query_id": [], "query": [], "vec_id": [], "score": []})
        heaps = search(Block(own, width, kind), Block(others, width, kind), k)
        count = [len(heap) for heap in heaps]
        found = [pair for heap in heaps for pair in heap]
        return pd.DataFrame({"query_id": np.repeat(own.vec_id.values, count), "query": np.repeat(own["query"].values, count),
                             "vec_id": [-number for _, number in found], "score": [score for score, _ in found]})

    key = ("part", "block")
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(meet, FOUND)
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
