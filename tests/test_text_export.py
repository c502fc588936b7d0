"""Fixed-width text layout and the text file sink."""

from __future__ import annotations

import glob
import os
import tempfile
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from gridform.operators.ranking import number_rows


def test_rows_are_numbered_within_groups(spark):
    """Positions equal a window's, for a group that spans partitions, ties and a null key."""
    df = spark.range(0, 2000, 1, 5).selectExpr(
        "CASE WHEN id % 10 < 7 THEN 'large' WHEN id % 10 < 9 THEN 'b' END AS grp", "id % 50 AS pts", "id")
    got = number_rows(df, [F.desc("pts"), "id"], "place", ["grp"])
    want = df.withColumn("place", F.row_number().over(Window.partitionBy("grp").orderBy(F.desc("pts"), "id")))
    assert got.exceptAll(want).count() == 0 and got.count() == 2000


def test_per_slice_exports_equal_single_leaderboards(spark, sf001):
    """Brute force: each slice-week table of the all-slice export equals the
    single leaderboard of that league, season, position and week."""
    from gridform.plans.context import StatData
    from gridform.plans.leaderboard import leaderboard_export_lines, leaderboard_text, weekly_leaderboard

    data = StatData(spark, sf001)
    exports = leaderboard_export_lines(data.slice_lines()).cache()
    picks = [(1, 2025, "WR", 13), (1, 2025, "QB", 12), (1000001, 2021, "RB", 7), (1000001, 2024, "TE", 20)]
    for league, season, position, week in picks:
        want = [r.line for r in leaderboard_text(
            weekly_leaderboard(data.lines(), league, season, position, week)).orderBy("line_no").collect()]
        got = [r.line for r in exports.where(
            f"league_id = {league} and season = {season} and position = '{position}' and week = {week}"
        ).orderBy("line_no").collect()]
        assert got == want and len(got) > 2
