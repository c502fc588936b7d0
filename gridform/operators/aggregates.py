"""Aggregations over stat lines: cutoffs, value inventories, points allowed and
summary tables.

All are hash aggregates with partial (map-side) aggregation; group keys always
include the slice, so a busy league splits into many groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform import SLICE


def latest_week(lines: DataFrame) -> DataFrame:
    """Per slice: ``max_week``, the latest week with any line (whatever the season
    type, even if only partly played), and ``upcoming_week`` = ``max_week`` + 1."""
    return lines.groupBy(*SLICE).agg(F.max("week").alias("max_week")).withColumn(
        "upcoming_week", (F.col("max_week") + 1).cast("int")
    )


def available_values(lines: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """The distinct values of ``column`` within each group of ``by``, sorted."""
    return lines.select(*by, column).distinct().orderBy(*by, column)


def points_allowed(lines: DataFrame) -> DataFrame:
    """Points each defense gave up to a position in each week.

    The defense is the line's opponent; lines without one are ignored.  A sum
    over only null points is 0.
    """
    return (
        lines.where(F.col("opponent_team").isNotNull())
        .groupBy(*SLICE, F.col("opponent_team").alias("def_team"), "week")
        .agg(F.coalesce(F.sum("fp"), F.lit(0.0)).alias("def_fp_allowed"))
    )


def weekly_position_summary(lines: DataFrame) -> DataFrame:
    """Per slice and week: lines, distinct players and points totals."""
    return lines.groupBy(*SLICE, "week").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("player_id").alias("players"),
        F.coalesce(F.sum("fp"), F.lit(0.0)).alias("total_fp"),
        F.avg("fp").alias("avg_fp"),
        F.max("fp").alias("max_fp"),
        F.count(F.when(F.col("fp").isNull(), 1)).alias("null_fp_lines"),
    )


def slice_inventory(lines: DataFrame) -> DataFrame:
    """Per slice: size and coverage of its stat lines."""
    return lines.groupBy(*SLICE).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("player_id").alias("players"),
        F.count_distinct("week").alias("weeks"),
        F.min("week").alias("first_week"),
        F.max("week").alias("max_week"),
        F.count(F.when(F.col("fantasy_points_ppr").isNull(), 1)).alias("null_ppr_lines"),
    )


def approx_points_percentiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per slice and week: exact count of scored lines and approximate median,
    90th and 99th percentiles of their points (mergeable quantile sketches, so
    the aggregate is partial and a hot slice-week never sits in one task)."""
    scored = lines.where(F.col("fp").isNotNull())
    q = F.percentile_approx("fp", [0.5, 0.9, 0.99], accuracy)
    return (
        scored.groupBy(*SLICE, "week")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select(
            *SLICE, "week", "lines",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


def approx_distinct_players(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per league and season: exact line count and a HyperLogLog++ estimate of
    distinct players (relative standard deviation ``rsd``)."""
    return lines.groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("player_id", rsd).alias("players"),
    )
