"""Feature windows on a hand-sized slice, in both modes."""

from __future__ import annotations

import math

import pytest
from fixtures import hand_lines, hand_schedule

from gridform.operators.aggregates import points_allowed
from gridform.operators.filters import slice_lines
from gridform.operators.windows import defense_form, latest_defense_form, player_form_snapshot
from gridform.plans.datasets import training_set, upcoming_features

N = None

DEFAULT = {
    ("AAA", 1): (1, N, N, N), ("AAA", 2): (2, 1, N, N), ("AAA", 3): (3, 2, N, N),
    ("AAA", 5): (4, 3, 2, N), ("AAA", 6): (5, 4, 3, N), ("AAA", 7): (18, 5, 4, 3),
    ("BBB", 1): (10, N, N, N), ("BBB", 2): (20, 10, N, N), ("BBB", 3): (36, 20, N, N),
    ("BBB", 5): (40, 36, 22, N), ("BBB", 6): (50, 40, 32, N), ("BBB", 7): (60, 50, 42, 31.2),
    ("DDD", 1): (7, N, N, N), ("DDD", 2): (0, 7, N, N),
}
AS_CODED = dict(DEFAULT)
AS_CODED.update({
    ("BBB", 1): (10, 18, 9, 6.4), ("BBB", 2): (20, 10, 11, 8), ("BBB", 3): (36, 20, 16, 11.4),
    ("BBB", 5): (40, 36, 22, 17.8), ("BBB", 6): (50, 40, 32, 24.8),
    ("DDD", 1): (7, 60, 50, 41.2), ("DDD", 2): (0, 7, 39, 38.6),
})


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


@pytest.fixture(scope="module")
def lines(spark):
    return slice_lines(hand_lines(spark))


@pytest.mark.parametrize("as_coded,expected", [(False, DEFAULT), (True, AS_CODED)])
def test_defense_form(lines, as_coded, expected):
    rows = defense_form(points_allowed(lines), as_coded=as_coded).collect()
    got = {(r.def_team, r.week): (r.def_fp_allowed, r.def_fp_prev1, r.def_fp_roll3, r.def_fp_roll5) for r in rows}
    assert set(got) == set(expected)
    for key, values in expected.items():
        assert all(close(a, b) for a, b in zip(got[key], values)), (key, got[key], values)


def test_training_set_default(lines):
    rows = {r.player_id: r for r in training_set(lines).collect()}
    assert set(rows) == {"p1", "p2", "p3"}
    p1, p2, p3 = rows["p1"], rows["p2"], rows["p3"]
    assert (p1.week, p1.team, p1.fp_prev1, p1.fp_roll3, p1.fp_roll5, p1.fp_season_avg) == (7, "AAA", 50, 40, 30, 30)
    assert (p1.def_fp_prev1, p1.def_fp_roll3, close(p1.def_fp_roll5, 31.2), p1.target_fp) == (50, 42, True, 60)
    assert (p2.fp_prev1, p2.fp_roll3, p2.fp_roll5, p2.fp_season_avg, p2.target_fp) == (5, 4, 3, 3, 6)
    assert (p2.def_fp_prev1, p2.def_fp_roll3, p2.def_fp_roll5) == (5, 4, 3)
    # Name and team come from the previous game.
    assert (p3.team, p3.fp_prev1, p3.fp_roll3, p3.fp_season_avg, p3.target_fp) == ("AAA", 6, 6, 6, 12)


def test_training_set_as_coded(lines):
    rows = training_set(lines, as_coded=True).collect()
    keys = sorted((r.player_id, r.week) for r in rows)
    assert keys == [("p1", 2), ("p1", 3), ("p1", 5), ("p1", 6), ("p1", 7), ("p2", 7), ("p3", 7)]


def test_snapshot_and_upcoming(spark, lines):
    snap = {r.player_id: r for r in player_form_snapshot(lines).collect()}
    assert set(snap) == {"p1", "p2", "p3", "p4"}
    assert (snap["p1"].week, snap["p1"].fp_prev1, snap["p1"].fp_roll3, snap["p1"].fp_roll5,
            snap["p1"].fp_season_avg) == (8, 60, 50, 40, 35)
    assert (snap["p3"].team, snap["p3"].fp_roll3) == ("BBB", 9)
    assert (snap["p4"].fp_prev1, snap["p4"].fp_roll3, snap["p4"].fp_season_avg) == (None, 7, 7)
    games = hand_schedule(spark)
    default = {r.player_id: r for r in upcoming_features(lines, games).collect()}
    coded = {r.player_id: r for r in upcoming_features(lines, games, as_coded=True).collect()}
    assert set(default) == set(coded) == {"p1", "p2", "p3"}
    assert (default["p1"].def_team, default["p1"].def_fp_prev1, default["p1"].def_fp_roll3) == ("BBB", 60, 50)
    assert close(default["p1"].def_fp_roll5, 41.2)
    assert (default["p2"].def_team, default["p2"].def_fp_prev1, default["p2"].def_fp_roll3) == ("AAA", 18, 9)
    assert close(default["p3"].def_fp_roll5, 6.4)
    assert (coded["p1"].def_fp_prev1, coded["p1"].def_fp_roll3, close(coded["p1"].def_fp_roll5, 31.2)) == (50, 42, True)
    assert (coded["p3"].def_fp_prev1, coded["p3"].def_fp_roll3, coded["p3"].def_fp_roll5) == (5, 4, 3)


def test_latest_defense_form_through_week(lines):
    rows = {r.def_team: r for r in latest_defense_form(points_allowed(lines), lines, through_week=3).collect()}
    assert rows["AAA"].week == 4 and rows["AAA"].def_fp_prev1 == 3 and rows["AAA"].def_fp_roll3 == 2
    assert rows["AAA"].def_fp_roll5 is None


def test_no_leakage_default_mode(spark, lines):
    """Changing points in week 5 or later never changes features of weeks <= 5."""
    from pyspark.sql import functions as F

    changed = lines.withColumn("fp", F.when(F.col("week") >= 5, F.col("fp") * 3 + 1).otherwise(F.col("fp")))

    def early(df, as_coded):
        feats = ["fp_prev1", "fp_roll3", "fp_roll5", "fp_season_avg", "def_fp_prev1", "def_fp_roll3", "def_fp_roll5"]
        return sorted(tuple(r) for r in training_set(df, as_coded).where("week <= 5")
                      .select("player_id", "week", *feats).collect())

    assert early(lines, False) == early(changed, False)
    assert early(lines, True) != early(changed, True)
