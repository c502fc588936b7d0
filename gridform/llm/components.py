"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of
    ``edges`` (a, b) but the roots.

    Alternates two steps that hang neighbours under the smallest of them, until
    every component is a star.  Minima are combined before each shuffle, so a
    node with many neighbours is no hot key.
    """
    smaller = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .filter("a != b").distinct(), "edges")
    state = None
    while True:
        both = smaller.union(smaller.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = stored(hung.distinct(), "edges")
        low = hung.groupBy("a").agg(F.min("b").alias("low"))
        linked = hung.join(low, "a")
        smaller = stored(linked.select("a", F.col("low").alias("b"))
                         .union(linked.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                         .distinct(), "edges")
        checksum = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        now = tuple(smaller.agg(F.count("*"), checksum).first())
        if now == state or not now[0]:
            return smaller.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
