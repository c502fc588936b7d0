"""Leaderboard history, role periods and draft values against brute force."""

from __future__ import annotations

import itertools
import math
import random
from datetime import datetime, timedelta

import pytest

from gridform import POSITIONS
from gridform.operators import board_history, draft_value, role_periods

START = datetime(2025, 9, 1)


@pytest.mark.parametrize("part_rows", [1_000_000, 20])
def test_board_history_shows_every_moment(spark, monkeypatch, part_rows):
    monkeypatch.setattr(board_history, "PART_ROWS", part_rows)  # 20: large boards are followed in parts first
    draw, rows = random.Random(8), []
    for player, week in itertools.product(range(14), (1, 2)):
        for minute in draw.sample(range(40), draw.randint(0, 5)):
            points = draw.choice([None, 3.0, 0.0, -1.5, 7.25, 9.0])
            rows.append((1, f"p{player:02d}", 2025, week, draw.choice(["WR", "WR", "WR", "wr", "QB"]), START + timedelta(minutes=minute), points, points))
    feed = spark.createDataFrame(rows + rows[:30], "league_id long, player_id string, season int, week int, position string, "
                                 "updated_at timestamp, fantasy_points double, fantasy_points_ppr double")
    periods = board_history.leaderboard_history(feed, n=3).collect()
    for minute, week, position in itertools.product(range(-1, 42), (1, 2), POSITIONS):
        now, newest = START + timedelta(minutes=minute), {}
        for row in sorted(rows, key=lambda row: row[5]):
            if row[5] <= now and row[3] == week:
                newest[row[1]] = row
        board = sorted((row[7] is None, -(row[7] or 0), player, row[7]) for player, row in newest.items() if row[4] == position)[:3]
        shown = [(p.player_id, p.fantasy_points) for p in periods
                 if p.week == week and p.position == position and p.from_at <= now and (p.to_at is None or p.to_at > now)]
        assert sorted(shown) == sorted((player, points) for *_, player, points in board)
    lasting = {(p.week, p.position, p.player_id, p.fantasy_points, p.from_at) for p in periods}
    assert not any((p.week, p.position, p.player_id, p.fantasy_points, p.to_at) in lasting for p in periods)  # periods are unbroken


def cost(games):
    mean = sum(games) / len(games)
    return sum(2 * x * math.log(x / mean) for x in games if x)


def test_role_periods_are_the_best_of_all_cuts():
    draw = random.Random(3)
    series = [[0], [5], [0, 0, 0], [3, 3, 12, 12], [1, 0, 20, 22, 19, 2]]
    series += [[draw.choice([0, 1, 3, 12, 30]) for _ in range(draw.randint(1, 9))] for _ in range(60)]
    for games in series:
        options = []
        for k in range(len(games)):
            for cuts in itertools.combinations(range(1, len(games)), k):
                bounds = [0, *cuts, len(games)]
                total = sum(cost(games[a:b]) for a, b in zip(bounds, bounds[1:])) + 2 * math.log(len(games)) * k
                options.append((total, k, [0, *cuts]))
        least = min(options)[0]
        assert role_periods.period_starts(games) == min(o[1:] for o in options if o[0] <= least + 1e-9)[1]


def test_role_periods_of_a_season(spark):
    workloads = [2, 3, 2, None, 14, 15, -1, 13]
    rows = [(1, 2025, "RB", "a", week, 0, x, 0) for week, x in enumerate(workloads, 1)] + [(1, 2025, "RB", "b", 1, None, 1, 1)]
    lines = spark.createDataFrame(rows, "league_id long, season int, position string, player_id string, week int, "
                                  "passing_attempts int, rushing_attempts int, targets int")
    found = [tuple(row)[3:] for row in role_periods.player_role_periods(lines).orderBy("period").collect()]
    assert found == [("a", 1, 1, 3, 3, pytest.approx(7 / 3), None), ("a", 2, 5, 8, 3, 14.0, pytest.approx(14 - 7 / 3))]


def test_draft_values_of_a_small_league(spark):
    # One manager starts one QB, two RB, two WR, one TE and the best other RB, WR or TE.
    points = {"QB": [300, 280], "RB": [200, 150, 140, 90], "WR": [180, 170, 139, 100], "TE": [120]}
    totals = spark.createDataFrame([(1, 2025, position, f"{position}{i}", "x", float(x)) for position, all_ in points.items()
                                    for i, x in enumerate(all_)], "league_id long, season int, position string, player_id string, "
                                   "player_name string, total_fp double")
    board = draft_value.draft_value_board(totals, managers=1).orderBy("overall_rank").collect()
    assert {r.player_id for r in board if r.starter} == {"QB0", "RB0", "RB1", "RB2", "WR0", "WR1", "TE0"}
    assert {r.position: r.replacement_fp for r in board} == {"QB": 280, "RB": 90, "WR": 139, "TE": 0}
    assert [r.player_id for r in board[:4]] == ["TE0", "RB0", "RB1", "RB2"] and board[0].value == 120


def test_curated_lines_are_derived_once(spark, sf0001):
    from gridform.plans import features

    for job in (features.filter_week_job, features.history_through_job, features.player_form_snapshot_job, features.defense_trend_job):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert "player_week_stats" not in plan and plan.count("fantasy_points") == 0  # reads the checkpoint only
