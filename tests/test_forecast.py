"""Checks of past projections, pooled forecasts and the rest of the season."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from gridform.operators.defense_rating import schedule_adjusted_defense
from gridform.plans.context import StatData
from gridform.plans.scoring_totals import season_totals_by_label


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return StatData(spark, sf001).feature_lines(league_id=1000001)


def test_adjusted_defense_minimises_the_penalised_error(spark):
    games = [("A", "B", 1, 10.0), ("B", "A", 1, 4.0), ("A", "C", 2, None), ("C", "A", 2, 7.0), (None, "B", 3, 5.0),
             ("A", None, 4, 90.0)]
    schema = "league_id bigint, season int, position string, team string, opponent_team string, week int, fp double"
    rows = spark.createDataFrame([(1, 2025, "WR", *g) for g in games], schema)
    rated = {r.def_team: r for r in schedule_adjusted_defense(rows).collect()}

    played = [(t, d, y or 0.0) for t, d, _, y in games if d]
    teams, defenses = ["A", "B", "C", None], ["A", "B", "C"]
    design = [[1.0, *[float(t == x) for x in teams], *[float(d == x) for x in defenses]] for t, d, _ in played]
    penalty = np.eye(8)[1:]
    solved = np.linalg.lstsq(np.vstack([design, penalty]), np.r_[[y for *_, y in played], np.zeros(7)], rcond=None)[0]
    for place, name in enumerate(defenses):
        assert np.isclose(rated[name].adjusted_allowed, solved[0] + solved[5 + place])
    assert (rated["B"].games, rated["B"].raw_allowed, rated["C"].raw_allowed) == (2, 7.5, 0.0)


def test_a_label_without_any_column_is_an_error_only_alone(spark):
    export = spark.createDataFrame([(1, 2025, 3.0), (1, 2025, None)],
                                   "league_id bigint, season int, fantasy_points_ppr double")
    totals = season_totals_by_label({"one": export}, ["ppr", "half"]).collect()
    assert [(r.label, r.lines, r.total_fp) for r in totals] == [("ppr", 2, 3.0)]
    with pytest.raises(ValueError, match="tried .*fantasy_points_hppr"):
        season_totals_by_label({"one": export}, ["half"])
