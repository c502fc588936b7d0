"""Weekly leaderboard: ordering, both display modes, limits and errors."""

from __future__ import annotations

import pytest
from fixtures import stat_lines_frame

from gridform.plans.leaderboard import leaderboard_rows, weekly_leaderboard


@pytest.fixture(scope="module")
def lines(spark):
    # Made-up lines: A scores 10 standard / 11 PPR, B 8 / 16, C has no points.
    return stat_lines_frame(spark, [
        dict(player_id="A", week=3, recent_team="T1", opponent_team="T2", fantasy_points=10.0,
             fantasy_points_ppr=11.0, targets=5),
        dict(player_id="B", week=3, recent_team="T3", opponent_team="T4", fantasy_points=8.0,
             fantasy_points_ppr=16.0, targets=9),
        dict(player_id="C", week=3, recent_team="T3", opponent_team="T4"),
        dict(player_id="D", week=3, recent_team="T5", opponent_team="T6", fantasy_points=8.0,
             fantasy_points_ppr=16.0),
        dict(player_id="E", week=2, recent_team="T5", opponent_team="T6", fantasy_points=1.0,
             fantasy_points_ppr=1.0),
        dict(player_id="Q", week=2, position="QB", recent_team="T5", opponent_team="T6",
             fantasy_points=20.0, fantasy_points_ppr=20.0, passing_yards=300),
    ])


def shown(board):
    return [(r.player, r.fantasy_points) for r in leaderboard_rows(board).collect()]


def test_standard_scoring_default_and_as_coded(lines):
    default = weekly_leaderboard(lines, 1, 2025, scoring="standard")
    assert default.week == 3
    assert shown(default) == [("Name A", 10.0), ("Name B", 8.0), ("Name D", 8.0), ("Name C", None)]
    coded = weekly_leaderboard(lines, 1, 2025, scoring="standard", as_coded=True)
    assert shown(coded) == [("Name C", None), ("Name A", 11.0), ("Name B", 16.0), ("Name D", 16.0)]


def test_ppr_ties_by_player_and_limit(lines):
    assert shown(weekly_leaderboard(lines, 1, 2025, n=2)) == [("Name B", 16.0), ("Name D", 16.0)]
    assert shown(weekly_leaderboard(lines, 1, 2025, n=0)) == []
    with pytest.raises(ValueError):
        weekly_leaderboard(lines, 1, 2025, n=-1)


def test_week_default_is_per_position_and_metrics_follow_position(lines):
    qb = weekly_leaderboard(lines, 1, 2025, position="qb")
    assert qb.week == 2
    rows = leaderboard_rows(qb)
    assert rows.columns == ["player", "team", "opponent", "week", "fantasy_points", "pass_attempts",
                            "pass_completions", "passing_yards", "passing_td", "interceptions", "rushing_yards"]
    assert rows.first()["passing_yards"] == 300


def test_empty_position_and_week_are_rejected(lines):
    with pytest.raises(ValueError, match="Positions present"):
        weekly_leaderboard(lines, 1, 2025, position="TE")
    with pytest.raises(ValueError, match=r"Weeks present: \[2, 3\]"):
        weekly_leaderboard(lines, 1, 2025, week=9)
