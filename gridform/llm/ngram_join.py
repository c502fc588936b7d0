"""Near-duplicate documents by the Jaccard similarity of their five-word shingles.

MinHash signatures are cut into bands; documents that agree in a band are
candidates.  Band and row counts follow from the threshold and the recall asked
for.  Texts with equal shingle sets are one class and enter once.  Candidates
are gathered by the connected parts of the band graph, so each document's full
shingle set is shipped once, however many bands it shares; parts beyond a size
are cut into blocks that meet pairwise.  Every pair in a part is verified on the
full sets, and only counts and a spanning forest leave a task, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.llm.components import components
from gridform.llm.shingles import constants, minhash, mixed, shingle_sets
from gridform.llm.tables import attachable, free_name, stored
from gridform.llm.words import NON_BLANK

THRESHOLD, RECALL = 0.8, 0.999
BLOCK = 1000
COLUMNS = 4096


def band_plan(threshold: float, recall: float, hashes: int = 100) -> tuple[int, int]:
    """Bands and rows: the most selective banding that finds a pair at the
    threshold with at least this probability, within so many hashes."""
    for rows in range(hashes, 1, -1):
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - threshold**rows)))
        if bands * rows <= hashes:
            return bands, rows
    return hashes, 1


def signatures(docs: DataFrame, threshold: float, recall: float) -> DataFrame:
    """``doc_id``, a 128-bit hash of the shingle set and the band hashes (null: no words)."""
    bands, rows = band_plan(threshold, recall)
    factors, salt, places = constants(bands * rows, 4), constants(bands, 5), constants(rows, 6)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed = lambda x: x.astype(np.uint64).view(np.int64)
        for batch in batches:
            one, two, keys = [], [], []
            for shingles in shingle_sets(batch.column(1)):
                one.append(mixed(shingles).sum(dtype=np.uint64))
                two.append(mixed(shingles ^ salt[0]).sum(dtype=np.uint64))
                least = minhash(shingles, factors).reshape(bands, rows)
                keys.append(signed(mixed((least * places).sum(axis=1) + salt)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(signed(np.array(one))), pa.array(signed(np.array(two))),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "one", "two", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, one long, two long, bands array<long>")


def linked(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of shingle sets are similar, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[codes] > 1
    owner, codes = owner[shared], (np.cumsum(counts > 1) - 1)[codes[shared]]
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(codes[-1]) + 1 if len(codes) else 0, COLUMNS):
        a, b = np.searchsorted(codes, [start, start + COLUMNS])
        part = np.zeros((len(sets), min(COLUMNS, int(codes[-1]) + 1 - start)), np.float32)
        part[owner[a:b], codes[a:b] - start] = 1
        common += part @ part.T
    sizes = np.array([len(s) for s in sets], np.float64)
    similar = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(similar, False)
    return similar


def roots(similar: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the first row of its component."""
    root = np.arange(len(similar))
    while True:
        lower = np.minimum(root, np.where(similar, root, len(root)).min(axis=1))
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest id among all
    documents that links connect with it), ``copy_of`` (the smallest id with the
    same shingles) and ``n_links`` (how many different texts are similar to its own).

    Texts without words, null ones included, are similar to none.  Rows without a
    ``doc_id`` are left out.  Repeated rows are copies of one another; different
    texts need different ids.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    signed = stored(signatures(texts, threshold, recall), "minhash-signatures")
    classes = stored(signed.filter("bands IS NOT NULL").groupBy("one", "two").agg(
        F.min("doc_id").alias("copy_of"), F.first("bands").alias("bands")), "minhash-classes")
    keys = classes.select("copy_of", F.explode("bands").alias("band"))
    heads = attachable(stored(keys.groupBy("band").agg(F.min("copy_of").alias("a"), F.max("copy_of").alias("last"))
                              .filter("a < last").drop("last"), "minhash-bands"))
    parts = components(keys.join(heads, "band").select("a", F.col("copy_of").alias("b")).distinct())
    parts = stored(parts.union(parts.select(F.col("root").alias("node"), "root").distinct()), "candidate-parts")

    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    sized = attachable(stored(parts.groupBy("root").agg(F.count("*").alias("members")).withColumn("blocks", blocks), "candidate-sizes"))
    groups = max(1, parts.count() // BLOCK)
    placed = parts.join(sized, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = attachable(stored(placed.select(F.col("node").alias("doc_id"), "root", "blocks", "block"), "candidates"))

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["at", "shingles"])

    place = F.struct("doc_id", "root", "blocks", "block").alias("at")
    candidates = texts.join(placed, "doc_id").select(place, "text")
    sets = candidates.mapInArrow(shingled, "at struct<doc_id:long,root:long,blocks:int,block:int>, shingles binary")
    # A block meets every block of its part, itself included; small parts share groups.
    met = F.explode(F.sequence(F.lit(0), F.col("at.blocks") - 1)).alias("met")
    group = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(groups))).otherwise(F.col("root"))
    meetings = sets.select("at.*", "shingles", met).select(
        "doc_id", "root", "blocks", "block", "shingles", group.alias("group"), (F.col("blocks") > 1).alias("large"),
        F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"))

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in rows.drop_duplicates("doc_id").sort_values("doc_id").groupby("root"):
            similar = linked([np.frombuffer(s, np.uint64) for s in part.shingles], threshold)
            if part.low.iloc[0] != part.high.iloc[0]:
                similar &= part.block.values[:, None] != part.block.values
            ids = part.doc_id.values
            found.append(pd.DataFrame({"doc_id": ids, "first": ids[roots(similar)], "n_links": similar.sum(axis=1), "large": part.large.values}))
        return pd.concat(found)

    links = stored(meetings.groupBy("large", "group", "low", "high").applyInPandas(
        verify, "doc_id long, first long, n_links long, large boolean"), "verified-links")
    whole = links.filter("NOT large").select(F.col("doc_id").alias("node"), F.col("first").alias("root"))
    across = links.filter("large AND first != doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    found = whole if across.isEmpty() else whole.union(components(across))
    counts = links.groupBy(F.col("doc_id").alias("copy_of")).agg(F.sum("n_links").alias("n_links"))
    described = classes.drop("bands").join(counts, "copy_of", "left").join(
        found.withColumnRenamed("node", "copy_of"), "copy_of", "left")
    described = attachable(stored(described, "near-duplicate-classes"))
    return signed.join(described, ["one", "two"], "left").select(
        "doc_id", F.coalesce("root", "copy_of", "doc_id").alias("class_id"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without rows that are near-duplicates of one with a smaller id.

    Rows without a ``doc_id`` stay.  Every other row is judged by its own text: of
    rows that repeat id and text one stays, and different texts under one id are
    different documents.
    """
    row = free_name(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    known = rows.filter("doc_id IS NOT NULL").select(F.col(row).alias("row"), "doc_id", "text")
    classes = near_duplicates(known.select(F.col("row").alias("doc_id"), "text"), **options)
    # Texts without words are similar to none, so only repeated rows of them are alike.
    wordless = F.when(~F.coalesce("text", F.lit("")).rlike(NON_BLANK), F.struct("doc_id", F.xxhash64("text")))
    members = known.select("row", "doc_id", wordless.alias("wordless")).join(
        classes.select(F.col("doc_id").alias("row"), "class_id"), "row")
    members = stored(members.withColumn("class_id", F.when(F.col("wordless").isNull(), F.col("class_id"))), "near-duplicate-rows")
    first = members.groupBy("class_id", "wordless").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    later = attachable(stored(members.select("row").join(first, "row", "left_anti").withColumnRenamed("row", row), "near-duplicates"))
    return rows.join(later, row, "left_anti").select(*docs.columns)
