"""Exact search for the vectors with the largest inner products.

Queries and candidates are indexed together.  Pivots split the space into cells;
cells are cut into blocks of bounded size, so that many equal vectors are no hot
group.  In a task, a cover tree over the block's queries meets one over its
candidates: a pair of nodes is passed over when no inner product between them
can reach the worst of the k best scores that the query node has so far.

The same bound works between cells.  Queries first search their own cell; then
they visit only the blocks of cells whose covering radius leaves them a chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.llm.tables import attachable, stored

BLOCK, QUERIES, MOST_CELLS = 16_384, 4_096, 256
LEAF, CHILDREN = 64, 16
FOUND = "query_id long, vec_id long, score long"


def quantized(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null for a vector that is null or
    holds null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


class CoverTree:
    """Nested balls over vectors: each node has a centre, the exact radius that
    covers its vectors, and either children or, in a leaf, the vectors."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray | None = None):
        self.rows = np.arange(len(vectors)) if rows is None else rows
        own = vectors[self.rows]
        self.center = own.mean(axis=0)
        self.norm = float(np.linalg.norm(self.center))
        away = np.linalg.norm(own - self.center, axis=1)
        self.radius = float(away.max())
        self.children: list[CoverTree] = []
        if len(own) <= LEAF or self.radius == 0:
            return
        # Far points become centres until they cover the node at half its radius.
        nearest, distance = np.zeros(len(own), int), np.full(len(own), np.inf)
        far, count = int(away.argmax()), 0
        while count < CHILDREN and (count == 0 or distance[far] > self.radius / 2):
            to_new = np.linalg.norm(own - own[far], axis=1)
            nearest, distance = np.where(to_new < distance, count, nearest), np.minimum(distance, to_new)
            far, count = int(distance.argmax()), count + 1
        if count > 1:
            self.children = [CoverTree(vectors, self.rows[nearest == i]) for i in range(count) if (nearest == i).any()]


def highest(a: CoverTree, b: CoverTree) -> float:
    """No inner product between the vectors of two nodes is above this."""
    bound = float(a.center @ b.center) + a.radius * b.norm + b.radius * a.norm + a.radius * b.radius
    return bound + 1e-9 * abs(bound) + 1e-6


class Search:
    """The ``k`` best candidates of each query, ties to the smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, known: np.ndarray):
        self.queries, self.query_ids, self.vectors, self.ids, self.k = queries, query_ids, vectors, ids, k
        self.scores = np.full((len(queries), k), np.iinfo(np.int64).min)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.known = known
        # Doubles multiply exactly below 2 to the 53; larger numbers go as integers.
        widest = np.abs(queries).max(initial=0).astype(float) * np.abs(vectors).max(initial=0) * queries.shape[1]
        self.type = np.float64 if widest < 2**53 else np.int64
        pairs = [(CoverTree(queries.astype(float)), CoverTree(vectors.astype(float)))]
        while pairs:
            q, c = pairs.pop()
            if highest(q, c) < np.maximum(self.scores[q.rows, -1], self.known[q.rows]).min():
                continue
            if q.children and (q.radius >= c.radius or not c.children):
                pairs += [(child, c) for child in q.children]
            elif c.children:  # the most promising is searched first
                pairs += sorted(((q, child) for child in c.children), key=lambda pair: highest(*pair))
            else:
                for start in range(0, len(c.rows), 4096):
                    self.compare(q.rows, c.rows[start : start + 4096])

    def compare(self, q: np.ndarray, c: np.ndarray) -> None:
        scores = (self.queries[q].astype(self.type) @ self.vectors[c].astype(self.type).T).astype(np.int64)
        own = self.query_ids[q][:, None] == self.ids[c]
        scores[own] = np.iinfo(np.int64).min
        scores = np.hstack([self.scores[q], scores])
        ids = np.hstack([self.found[q], np.where(own, np.iinfo(np.int64).max, self.ids[c])])
        best = np.lexsort((ids, -np.maximum(scores, -np.iinfo(np.int64).max)))[:, : self.k]
        self.scores[q], self.found[q] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)

    def result(self) -> pd.DataFrame:
        real = self.found != np.iinfo(np.int64).max
        return pd.DataFrame({"query_id": np.repeat(self.query_ids, real.sum(axis=1)), "vec_id": self.found[real], "score": self.scores[real]})


def _matrix(rows: pd.Series) -> np.ndarray:
    vectors = [np.frombuffer(row, np.int64) for row in rows]
    matrix = np.zeros((len(vectors), max(map(len, vectors))), np.int64)
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return matrix


def _in_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` as bytes, with the nearest pivot's number and the distance."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(v, np.int64) for v in batch.column(1).to_pylist()]
            matrix = _matrix([row.tobytes() for row in rows])
            width = max(matrix.shape[1], pivots.shape[1])
            wide = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1]))).astype(float)
            away = np.stack([np.linalg.norm(wide(matrix) - pivot, axis=1) for pivot in wide(pivots)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([row.tobytes() for row in rows], pa.binary()),
                 pa.array(away.argmin(axis=1), pa.int32()), pa.array(away.min(axis=1))],
                ["vec_id", "is_query", "vector", "cell", "away"])

    return vectors.select("vec_id", "vector", "is_query").mapInArrow(
        place, "vec_id long, is_query boolean, vector binary, cell int, away double")


def _search(queries: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """Search of queries (with the ``cell`` and ``salt`` to visit) in those blocks."""
    key = ("cell", "salt", "part")

    def meet(own: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if own.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        both = _matrix(pd.concat([own.vector, candidates.vector]))
        known = own.known.fillna(np.iinfo(np.int64).min).values.astype(np.int64)
        return Search(both[: len(own)], own.vec_id.values, both[len(own) :], candidates.vec_id.values, k, known).result()

    return queries.groupBy(*key).cogroup(blocks.groupBy(*key)).applyInPandas(meet, FOUND)


def top_inner_products(vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest inner products of each query with any other row.

    ``vectors`` has ``vec_id``, ``vector`` (long array) and ``is_query``.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    id.  Rows with a null id or vector take no part.  Of repeated ids one row
    counts.  Shorter vectors are filled up with zeros.
    """
    rows = vectors.filter("vec_id IS NOT NULL AND vector IS NOT NULL")
    total = rows.count()
    cells = min(MOST_CELLS, -(-total // BLOCK))
    pivots = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(cells).select("vector").collect()
    pivots = _matrix([np.array(row.vector, np.int64).tobytes() for row in pivots]) if pivots else np.zeros((1, 1), np.int64)
    placed = stored(_in_cells(rows, pivots).dropDuplicates(["vec_id"]), "vector-cells")

    radius = F.max(F.when(F.col("is_query"), F.col("away")))
    sizes = {row.cell: row for row in placed.groupBy("cell").agg(
        F.count("*").alias("n"), F.count_if("is_query").alias("queries"), F.max("away").alias("radius"), radius.alias("reach")).collect()}
    numbers = lambda values: F.array(*[F.lit(int(v)) for v in values])
    salts = [-(-sizes[c].n // BLOCK) if c in sizes else 0 for c in range(len(pivots))]
    parts = max(1, -(-sum(row.queries for row in sizes.values()) // QUERIES))

    in_part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).cast("int").alias("part")
    blocks = placed.select(
        "vec_id", "vector", "cell", F.pmod(F.xxhash64("vec_id"), F.get(numbers(salts), F.col("cell"))).cast("int").alias("salt"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    queries = placed.filter("is_query").select("vec_id", "vector", F.col("cell").alias("home"), in_part)

    near = _search(queries.select("vec_id", "vector", F.col("home").alias("cell"), F.lit(0).alias("salt"), "part",
                                  F.lit(None).cast("long").alias("known")), blocks.filter("salt = 0"), k)
    near = stored(near, "nearest-in-own-cell")
    known = near.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") >= k, F.min("score")).alias("known"))
    queries = stored(queries.join(known, "vec_id", "left"), "vector-queries")
    worst = dict(queries.groupBy("home").agg(F.min(F.coalesce("known", F.lit(-(2**63))))).collect())

    # Cells number at most MOST_CELLS, so their pairs are weighed here.
    center = pivots.astype(float)
    norm = np.linalg.norm(center, axis=1)
    visits = []
    for home, least in worst.items():
        reach = sizes[home].reach
        for cell, row in sizes.items():
            bound = center[home] @ center[cell] + reach * norm[cell] + row.radius * norm[home] + reach * row.radius
            if bound * (1 + 1e-9) + 1 >= least:
                visits += [(home, cell, salt) for salt in range(salts[cell]) if (cell, salt) != (home, 0)]
    if visits:
        visits = attachable(stored(vectors.sparkSession.createDataFrame(visits, "home int, cell int, salt int"), "cell-visits"))
        near = near.union(_search(queries.join(visits, "home"), blocks, k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
