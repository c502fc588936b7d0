"""Equi-joins of the feature pipeline and the schedule reshaping they need.

None of these forces a join strategy: the small sides (per-slice cutoffs, one
week of games, one row per defense) are broadcast by adaptive execution when
their measured size allows, and fall back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform import SLICE
from gridform.operators.aggregates import latest_week
from gridform.operators.windows import DEFENSE_FEATURES

DEFENSE_COLUMNS = ("def_fp_allowed", *DEFENSE_FEATURES)


def schedule_opponents(games: DataFrame) -> DataFrame:
    """Both sides of every game as ``(team, def_team)`` rows; exact repeated game
    rows count once, null sides are kept."""
    distinct_games = games.dropDuplicates()
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("def_team")),
        F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("def_team")),
    )
    return distinct_games.select(
        "league_id", "season", "week", "game_id", F.inline(sides)
    )


def upcoming_games(opponents: DataFrame, lines: DataFrame, through_week: int | None = None) -> DataFrame:
    """Next week's games of each slice: the schedule sides of the slice's league
    and season in week cutoff + 1, tagged with the slice's position."""
    cut = latest_week(lines)
    if through_week is not None:
        cut = cut.withColumn("upcoming_week", F.lit(int(through_week) + 1))
    slices = cut.select(*SLICE, F.col("upcoming_week").alias("week"))
    return opponents.join(slices, ["league_id", "season", "week"], "inner").select(
        *SLICE, "week", "game_id", "team", "def_team"
    )


def join_defense_form(rows: DataFrame, defense: DataFrame, how: str = "left") -> DataFrame:
    """Attach the opposing defense's form for the row's week by slice, def_team
    and week; a null ``def_team`` never matches."""
    return rows.join(defense.select(*SLICE, "def_team", "week", *DEFENSE_COLUMNS),
                     [*SLICE, "def_team", "week"], how)


def join_next_opponent(snapshot: DataFrame, games: DataFrame) -> DataFrame:
    """Attach next week's opponent to each player's snapshot by the player's latest
    team; players whose team has no game drop out, two games give two rows."""
    sides = games.select(*SLICE, "week", "team", "def_team")
    return snapshot.join(sides, [*SLICE, "week", "team"], "inner")
