"""Versioned stat lines: restatements, re-deliveries and the current version.

The feed delivers a player's stat line for a game many times: exact
re-deliveries, and restatements with a later ``updated_at``.  The current
version of a key is its row with the latest ``updated_at``.  A key has few
repeats, so reductions to current versions deal the rows by line key once rather
than combine them before the shuffle, which would sort every input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridform import LINE_KEY
from gridform.sources.schema import STAT_COLUMN_NAMES

ROWS_PER_TASK = 200_000
"""Rows dealt to one task by line key (about), however many there are."""
ROWS_WORTH_A_TASK = 20_000
"""Smaller shares are not worth a task of their own."""


def dealt_by_key(rows: DataFrame) -> DataFrame:
    """``rows`` partitioned by line key into shares whose size does not grow with the
    tables.  The count behind it needs no column of a Parquet table."""
    count = rows.count()
    shares = min(rows.sparkSession.sparkContext.defaultParallelism, count // ROWS_WORTH_A_TASK)
    return rows.repartition(max(1, shares, -(-count // ROWS_PER_TASK)), *LINE_KEY)


def current_versions(feed: DataFrame, with_versions: bool = True) -> DataFrame:
    """One row per line key: the version with the greatest ``updated_at``, with
    every column of ``feed`` (select the columns you need first).

    ``versions`` counts the distinct ``updated_at`` values of the key.  Rows that
    share key and ``updated_at`` are identical deliveries, so ``distinct`` first
    collapses re-deliveries; then one aggregate per key keeps the newest version and
    counts the rest.  Rows are dealt by key before both, so they are shuffled once.
    """
    payload = [c for c in feed.columns if c not in LINE_KEY]
    aggs = [F.max_by(F.struct(*payload), F.col("updated_at")).alias("_row")]
    if with_versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    reduced = dealt_by_key(feed).distinct().groupBy(*LINE_KEY).agg(*aggs)
    cols = [F.col(c) if c in LINE_KEY else F.col(f"_row.{c}").alias(c) for c in feed.columns]
    return reduced.select(*cols, *(["versions"] if with_versions else []))


def current_lines(feed: DataFrame) -> DataFrame:
    """The current version of every feed key in the full canonical layout
    (``source='current'``, ``team`` = ``recent_team``)."""
    return current_versions(feed, with_versions=False).select(
        F.lit("current").alias("source"),
        *[F.col("recent_team").alias("team") if c == "team" else F.col(c) for c in STAT_COLUMN_NAMES],
    )


def stat_lines(feed: DataFrame, archive: DataFrame) -> DataFrame:
    """The curated stat lines: one row per player-week in the full canonical layout.

    Keys present in the live feed take their current version (``source='current'``,
    ``team`` = ``recent_team``); other keys take their archived row
    (``source='archive'``), exact repeats once.  ``feed`` is the feed under
    canonical feed names; ``archive`` is already conformed and tagged, and its
    columns are the result's.

    Both tables are unioned and dealt by key once, straight from the scans; a window
    over the key then keeps the feed's newest version, else the archived row.  One
    sort, which can spill, is all that a task holds, however many copies a key has.
    Filters on key columns and column pruning reach both Parquet scans.
    """
    derived = {"source": F.lit("current").alias("source"), "team": F.col("recent_team").alias("team")}
    current = feed.select(*[derived.get(c, c) for c in archive.columns]).withColumn("_priority", F.lit(1))
    both = current.unionByName(archive.withColumn("_priority", F.lit(0)))
    newest_first = Window.partitionBy(*LINE_KEY).orderBy(F.desc("_priority"), F.desc_nulls_last("updated_at"))
    return (
        dealt_by_key(both).withColumn("_rank", F.row_number().over(newest_first))
        .where(F.col("_rank") == 1)
        .select(*archive.columns)
    )


def corrections_log(feed: DataFrame) -> DataFrame:
    """Every restatement of a line: each distinct version after the first, with
    the PPR points before and after and their difference."""
    versions = feed.select(*LINE_KEY, "updated_at", "fantasy_points_ppr").dropDuplicates(
        [*LINE_KEY, "updated_at"]
    )
    w = Window.partitionBy(*LINE_KEY).orderBy("updated_at")
    return (
        versions.select(
            *LINE_KEY,
            "updated_at",
            F.lag("updated_at").over(w).alias("previous_updated_at"),
            F.lag("fantasy_points_ppr").over(w).alias("ppr_before"),
            F.col("fantasy_points_ppr").alias("ppr_after"),
        )
        .where(F.col("previous_updated_at").isNotNull())
        .withColumn("delta", F.col("ppr_after") - F.col("ppr_before"))
    )


def first_versions(feed: DataFrame) -> DataFrame:
    """One row per line key: its first delivered version (smallest ``updated_at``)."""
    payload = [c for c in feed.columns if c not in LINE_KEY]
    return feed.groupBy(*LINE_KEY).agg(
        F.min_by(F.struct(*payload), F.col("updated_at")).alias("_row")
    ).select(*LINE_KEY, *[F.col(f"_row.{c}").alias(c) for c in payload])

