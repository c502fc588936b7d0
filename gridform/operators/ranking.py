"""Top-n and rank numbering.

Per-group top-n uses ``row_number() <= n`` over a window; Spark plans that as a
``WindowGroupLimit`` that keeps only n rows per group on the map side before
the shuffle, so a hot group costs n rows per input partition, not its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.session import work_dir


def points_order(by: str, tie: str = "player_id", nulls_first: bool = False) -> list[Column]:
    """Descending order on ``by`` with ties broken by ``tie`` ascending."""
    primary = F.col(by).desc_nulls_first() if nulls_first else F.col(by).desc_nulls_last()
    return [primary, F.col(tie).asc_nulls_last()]


TIE_DIGITS = 9
"""Decimals kept when ranking on sums or means of points.  Points carry at most
two decimals, so rounding there only removes float noise, which would otherwise
split mathematically equal totals and make the tie-break engine-dependent."""


def total_order(by: str, tie: str = "player_id") -> list[Column]:
    """Descending order on a computed total or mean (rounded to ``TIE_DIGITS``),
    nulls last, ties by ``tie`` ascending."""
    return [F.round(F.col(by), TIE_DIGITS).desc_nulls_last(), F.col(tie).asc_nulls_last()]


def check_n(n: int) -> int:
    if n < 0:
        raise ValueError(f"n must be >= 0, got {n}")
    return int(n)


def top_n(df: DataFrame, order: Sequence[Column], n: int = 10) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` (a single top-k)."""
    return df.orderBy(*order).limit(check_n(n))


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number rows 1.. within each group of ``by`` in ``order``, without shared ranks."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("int"))


def top_n_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int = 10,
                 name: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group of ``by`` in ``order``, numbered ``name``."""
    return rank_within(df, by, order, name).where(F.col(name) <= check_n(n))


def number_rows(df: DataFrame, order_by: Sequence[Column | str], name: str = "line_no",
                within: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based position in ``order_by`` order, counted anew in each group of
    the columns ``within``, without a window over all rows of a group.

    A sort range-partitions the rows, so a large group spans several partitions.
    The sorted rows are checkpointed; each then gets its place in its partition
    plus the number of its group's rows in earlier partitions.
    """
    work_dir(df.sparkSession)
    ordered = df.orderBy(*within, *order_by)
    local = ordered.select("*", F.spark_partition_id().alias("_pid"),
                           F.monotonically_increasing_id().alias("_local")).checkpoint()
    counts = local.groupBy("_pid", *within).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_base"))
    earlier = Window.partitionBy(*within).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_pid").alias("_of"), *[F.col(c).alias(f"_of_{c}") for c in within],
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_base") + 1).alias("_offset"))
    same = F.col("_pid") == F.col("_of")
    for c in within:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return local.join(offsets, same).select(*df.columns, (F.col("_local") + F.col("_offset")).cast("int").alias(name))
