"""Small hand-built inputs shared by the tests.

All player, team and league values here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.sources.schema import STAT_COLUMN_NAMES, STAT_COLUMNS, struct_of

STAT_SCHEMA = struct_of(STAT_COLUMNS)


def stat_lines_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Curated stat lines (canonical layout, ``source='current'``) from partial
    dicts; ``team`` defaults to ``recent_team``, unlisted columns are null."""
    full = []
    for r in rows:
        row = {c: None for c in STAT_COLUMN_NAMES}
        row.update({"league_id": 1, "season": 2025, "position": "WR"})
        row.update(r)
        if row["team"] is None:
            row["team"] = row["recent_team"]
        if row["player_name"] is None:
            row["player_name"] = f"Name {row['player_id']}"
        full.append(tuple(row[c] for c in STAT_COLUMN_NAMES))
    return spark.createDataFrame(full, STAT_SCHEMA).withColumn("source", F.lit("current")).select(
        "source", *STAT_COLUMN_NAMES)


def hand_lines(spark: SparkSession) -> DataFrame:
    """Season 2025 WR lines of four players; nobody plays week 4, p3 changes
    team after week 3 and p4's second game has no points."""
    rows = []
    for week, pts in zip((1, 2, 3, 5, 6, 7), (10, 20, 30, 40, 50, 60)):
        rows.append(dict(player_id="p1", week=week, recent_team="AAA", opponent_team="BBB",
                         fantasy_points_ppr=float(pts), fantasy_points=float(pts)))
    for week, pts in zip((1, 2, 3, 5, 6, 7), (1, 2, 3, 4, 5, 6)):
        rows.append(dict(player_id="p2", week=week, recent_team="BBB", opponent_team="AAA",
                         fantasy_points_ppr=float(pts), fantasy_points=float(pts)))
    rows.append(dict(player_id="p3", week=3, recent_team="AAA", opponent_team="BBB",
                     fantasy_points_ppr=6.0, fantasy_points=6.0))
    rows.append(dict(player_id="p3", week=7, recent_team="BBB", opponent_team="AAA",
                     fantasy_points_ppr=12.0, fantasy_points=12.0))
    rows.append(dict(player_id="p4", week=1, recent_team="CCC", opponent_team="DDD",
                     fantasy_points_ppr=7.0, fantasy_points=7.0))
    rows.append(dict(player_id="p4", week=2, recent_team="CCC", opponent_team="DDD",
                     fantasy_points_ppr=None, fantasy_points=None))
    return stat_lines_frame(spark, rows)


def hand_schedule(spark: SparkSession) -> DataFrame:
    """One game in week 8: AAA at home to BBB."""
    return spark.createDataFrame(
        [("g8", 1, 2025, 8, "REG", datetime(2025, 11, 1, 17), "AAA", "BBB", None, None, "scheduled")],
        "game_id string, league_id bigint, season int, week int, game_type string, kickoff_at timestamp, "
        "home_team string, away_team string, home_score int, away_score int, status string",
    )


def feed_row(player_id: str, week: int, updated: datetime, ppr: float | None, **extra) -> dict:
    """A made-up feed delivery of one player's line."""
    row = dict(player_id=player_id, player_name=f"Name {player_id}", player_display_name=None, position="WR",
               league_id=1, season=2025, week=week, season_type="REG", game_id=f"1_2025_{week:02d}_AAA_BBB",
               recent_team="AAA", opponent_team="BBB", fantasy_points_ppr=ppr,
               fantasy_points=None if ppr is None else ppr - 1, updated_at=updated)
    row.update(extra)
    return row


T0 = datetime(2025, 9, 7, 20)
DAY = timedelta(days=1)
