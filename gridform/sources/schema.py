"""Declared schemas and column-name aliases of the input tables.

Stat exports drift in their column names between providers and years.  Each
canonical column has an ordered list of candidate names; the first one present
in a table wins, for the whole column (never row by row).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    """One canonical column: its candidate source names, in order of preference."""

    name: str
    candidates: tuple[str, ...]
    dtype: T.DataType
    required: bool = False


STRING = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
TIMESTAMP = T.TimestampType()

# Canonical stat-line columns and the names they go by in the feed, in the
# archived export and in older public stat dumps.
STAT_COLUMNS: tuple[ColumnSpec, ...] = (
    ColumnSpec("player_id", ("player_id",), STRING, True),
    ColumnSpec("player_name", ("player_name", "player_display_name", "name"), STRING, True),
    ColumnSpec("player_display_name", ("player_display_name",), STRING),
    ColumnSpec("position", ("position", "position_group", "pos"), STRING, True),
    ColumnSpec("league_id", ("league_id",), LONG, True),
    ColumnSpec("season", ("season",), INT, True),
    ColumnSpec("week", ("week",), INT, True),
    ColumnSpec("season_type", ("season_type",), STRING),
    ColumnSpec("game_id", ("game_id",), STRING),
    ColumnSpec("team", ("team", "recent_team"), STRING, True),
    ColumnSpec("recent_team", ("recent_team", "team"), STRING, True),
    ColumnSpec("opponent_team", ("opponent_team", "opponent"), STRING, True),
    ColumnSpec("completions", ("completions", "passing_completions", "pass_completions"), INT),
    ColumnSpec("passing_attempts", ("passing_attempts", "pass_attempts"), INT),
    ColumnSpec("passing_yards", ("passing_yards", "pass_yards"), INT),
    ColumnSpec("passing_tds", ("passing_tds", "pass_td"), INT),
    ColumnSpec("interceptions", ("interceptions", "int"), INT),
    ColumnSpec("rushing_attempts", ("rushing_attempts", "rush_attempts", "rush_att"), INT),
    ColumnSpec("rushing_yards", ("rushing_yards", "rush_yards", "rush_yds"), INT),
    ColumnSpec("rushing_tds", ("rushing_tds", "rush_td", "rushing_touchdowns"), INT),
    ColumnSpec("targets", ("targets",), INT),
    ColumnSpec("receptions", ("receptions", "rec"), INT),
    ColumnSpec("receiving_yards", ("receiving_yards", "rec_yds"), INT),
    ColumnSpec("receiving_tds", ("receiving_tds", "rec_td"), INT),
    ColumnSpec("fumbles_lost", ("fumbles_lost",), INT),
    ColumnSpec("fantasy_points", ("fantasy_points",), DOUBLE),
    ColumnSpec("fantasy_points_ppr", ("fantasy_points_ppr",), DOUBLE),
    ColumnSpec("updated_at", ("updated_at",), TIMESTAMP),
)

STAT_COLUMN_NAMES = tuple(spec.name for spec in STAT_COLUMNS)

BOX_SCORE = (
    "completions", "passing_attempts", "passing_yards", "passing_tds", "interceptions",
    "rushing_attempts", "rushing_yards", "rushing_tds", "targets", "receptions",
    "receiving_yards", "receiving_tds", "fumbles_lost",
)

# Columns of the live feed, in stored order (the feed has no separate team column).
FEED_COLUMNS = tuple(name for name in STAT_COLUMN_NAMES if name != "team")

SCHEDULE_COLUMNS: tuple[ColumnSpec, ...] = (
    ColumnSpec("game_id", ("game_id",), STRING),
    ColumnSpec("league_id", ("league_id",), LONG),
    ColumnSpec("season", ("season",), INT, True),
    ColumnSpec("week", ("week",), INT, True),
    ColumnSpec("game_type", ("game_type",), STRING),
    ColumnSpec("kickoff_at", ("kickoff_at",), TIMESTAMP),
    ColumnSpec("home_team", ("home_team", "home"), STRING, True),
    ColumnSpec("away_team", ("away_team", "away"), STRING, True),
    ColumnSpec("home_score", ("home_score",), INT),
    ColumnSpec("away_score", ("away_score",), INT),
    ColumnSpec("status", ("status",), STRING),
)

LEAGUE_COLUMNS: tuple[ColumnSpec, ...] = (
    ColumnSpec("league_id", ("league_id",), LONG, True),
    ColumnSpec("league_code", ("league_code",), STRING),
    ColumnSpec("league_name", ("league_name",), STRING),
    ColumnSpec("level", ("level",), STRING),
    ColumnSpec("country_code", ("country_code",), STRING),
    ColumnSpec("team_count", ("team_count",), INT),
    ColumnSpec("first_season", ("first_season",), INT),
    ColumnSpec("last_season", ("last_season",), INT),
    ColumnSpec("scoring_label", ("scoring_label",), STRING),
)


def struct_of(specs: tuple[ColumnSpec, ...]) -> T.StructType:
    """The declared Spark schema of a list of canonical columns."""
    return T.StructType([T.StructField(s.name, s.dtype, True) for s in specs])
