"""Model inputs: point-in-time training rows and next-week feature rows.

Both cover every slice in one plan.  The player side is one window pass over
the stat lines (no loop over weeks); the defense side is a small aggregate and
a window over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridform import SLICE
from gridform.operators.aggregates import points_allowed
from gridform.operators.filters import drop_incomplete
from gridform.operators.joins import (
    DEFENSE_COLUMNS,
    join_defense_form,
    join_next_opponent,
    schedule_opponents,
    upcoming_games,
)
from gridform.operators.windows import (
    DEFENSE_FEATURES,
    PLAYER_FEATURES,
    defense_form,
    latest_defense_form,
    player_form_history,
    player_form_snapshot,
)

FEATURES = (
    "fp_prev1", "fp_roll3", "fp_roll5", "fp_season_avg", "week",
    "def_fp_prev1", "def_fp_roll3", "def_fp_roll5",
)
"""The model's eight features, in order."""

LABEL = "target_fp"

TRAINING_COLUMNS = (
    *SLICE, "player_id", "week", "player_name", "team", *PLAYER_FEATURES,
    "target_fp", "def_team", *DEFENSE_COLUMNS,
)

UPCOMING_COLUMNS = (
    *SLICE, "player_id", "player_name", "team", "week", *PLAYER_FEATURES,
    "def_team", *DEFENSE_COLUMNS,
)


def history_with_defense(lines: DataFrame, as_coded: bool = False) -> DataFrame:
    """Every player-game with its earlier form and the opposing defense's form
    for that week; nothing is dropped (defense columns null when unmatched)."""
    defense = defense_form(points_allowed(lines), as_coded=as_coded)
    joined = join_defense_form(player_form_history(lines), defense, "left")
    return joined.select(*TRAINING_COLUMNS)


def training_set(lines: DataFrame, as_coded: bool = False) -> DataFrame:
    """Training rows: player-games whose defense has form for that week and whose
    features and label are all known.  ``def_fp_allowed`` holds the game's own
    result and is kept for audit, never used as a feature."""
    defense = defense_form(points_allowed(lines), as_coded=as_coded)
    joined = join_defense_form(player_form_history(lines), defense, "inner")
    required = [*PLAYER_FEATURES, *DEFENSE_FEATURES, LABEL]
    return drop_incomplete(joined, required).select(*TRAINING_COLUMNS)


def upcoming_features(
    lines: DataFrame, games: DataFrame, through_week: int | None = None, as_coded: bool = False
) -> DataFrame:
    """Feature rows for each slice's next week: every player's current form, the
    defense the player's latest team meets, and that defense's current form.

    Rows whose defense has no form, or a null defense feature, are dropped; null
    player features are kept (scoring leaves such rows out).
    """
    snapshot = player_form_snapshot(lines, through_week)
    games_next = upcoming_games(schedule_opponents(games), lines, through_week)
    with_opponent = join_next_opponent(snapshot, games_next)
    defense = latest_defense_form(points_allowed(lines), lines, through_week, as_coded=as_coded)
    joined = with_opponent.join(
        defense.select(*SLICE, "def_team", *DEFENSE_COLUMNS), [*SLICE, "def_team"], "inner"
    )
    return drop_incomplete(joined, list(DEFENSE_FEATURES)).select(*UPCOMING_COLUMNS)


def next_opponents(lines: DataFrame, games: DataFrame, through_week: int | None = None) -> DataFrame:
    """Each player's snapshot paired with next week's opponent (before defense form)."""
    snapshot = player_form_snapshot(lines, through_week)
    games_next = upcoming_games(schedule_opponents(games), lines, through_week)
    return join_next_opponent(snapshot, games_next).select(
        *SLICE, "player_id", "player_name", "team", "week", *PLAYER_FEATURES, "def_team"
    )


def upcoming_matchups(lines: DataFrame, games: DataFrame, through_week: int | None = None) -> DataFrame:
    """Next week's games per slice with the current form of each opposing defense
    (null when the defense has none); no game is dropped."""
    games_next = upcoming_games(schedule_opponents(games), lines, through_week)
    defense = latest_defense_form(points_allowed(lines), lines, through_week)
    return games_next.join(
        defense.select(*SLICE, "def_team", *DEFENSE_COLUMNS), [*SLICE, "def_team"], "left"
    ).select(*SLICE, "week", "game_id", "team", "def_team", *DEFENSE_COLUMNS)
