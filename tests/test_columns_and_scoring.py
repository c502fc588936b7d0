"""Column aliases, scoring resolution and the position filter."""

from __future__ import annotations

import warnings

import pytest
from fixtures import stat_lines_frame
from pyspark.sql import functions as F

from gridform.functions.scoring import resolve_scoring, select_scoring
from gridform.operators.filters import filter_position
from gridform.plans.context import StatData
from gridform.session import scratch_path
from gridform.sources.conform import column_sources, conform_columns
from gridform.sources.schema import SCHEDULE_COLUMNS, STAT_COLUMNS
from gridform.sources.tables import ARCHIVE, FEED, read_table


def test_fallback_names_match_first_choice(spark):
    first = spark.createDataFrame(
        [("x1", "Ann", "WR", 7, 2025, 3, "AAA", "BBB", 12.5, 14.5)],
        "player_id string, player_name string, position string, league_id bigint, season int, week int, "
        "recent_team string, opponent_team string, fantasy_points double, fantasy_points_ppr double")
    fallback = spark.createDataFrame(
        [("x1", "Ann", "WR", 7, 2025, 3, "AAA", "BBB", 12.5, 14.5)],
        "player_id string, name string, pos string, league_id bigint, season int, week int, "
        "recent_team string, opponent string, fantasy_points double, fantasy_points_ppr double")
    assert conform_columns(first, STAT_COLUMNS).collect() == conform_columns(fallback, STAT_COLUMNS).collect()


def test_choice_is_per_column_not_per_row(spark):
    df = spark.createDataFrame([("x1", None, "Ann Full")],
                               "player_id string, player_name string, player_display_name string")
    specs = tuple(s for s in STAT_COLUMNS if s.name in ("player_id", "player_name"))
    assert column_sources(df.columns, specs) == {"player_id": "player_id", "player_name": "player_name"}
    assert conform_columns(df, specs).first()["player_name"] is None


def test_team_and_recent_team_differ(spark):
    df = spark.createDataFrame([("T1", "T2")], "team string, recent_team string")
    specs = tuple(s for s in STAT_COLUMNS if s.name in ("team", "recent_team"))
    row = conform_columns(df, specs).first()
    assert (row["team"], row["recent_team"]) == ("T1", "T2")


def test_missing_required_column_names_tried_and_present(spark):
    df = spark.createDataFrame([(1, 2)], "season int, week int")
    with pytest.raises(ValueError) as err:
        conform_columns(df, SCHEDULE_COLUMNS)
    # All missing columns are in the one message, with what the table has.
    assert all(name in str(err.value) for name in ("home_team", "away_team", "season, week"))


def test_schedule_fallback_names(spark):
    df = spark.createDataFrame([(2025, 1, "A", "B")], "season int, week int, home string, away string")
    row = conform_columns(df, SCHEDULE_COLUMNS).first()
    assert (row["home_team"], row["away_team"], row["game_id"]) == ("A", "B", None)


@pytest.mark.parametrize("label,column,warns", [
    ("ppr", "fantasy_points_ppr", False), ("PPR", "fantasy_points_ppr", False),
    ("half", "fantasy_points", True), ("0.5ppr", "fantasy_points", True),
    ("standard", "fantasy_points", False), ("std", "fantasy_points", False),
    ("custom", "fantasy_points", True), (" ppr", "fantasy_points", True),
])
def test_resolve_scoring(label, column, warns):
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        assert resolve_scoring(["fantasy_points", "fantasy_points_ppr"], label) == column
    assert bool(caught) == warns


def test_half_uses_its_own_column_when_present():
    cols = ["fantasy_points", "fantasy_points_ppr", "fantasy_points_half_ppr"]
    assert resolve_scoring(cols, "half") == "fantasy_points_half_ppr"


def test_tables_without_usual_points_columns():
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        assert resolve_scoring(["fantasy_points"], "ppr") == "fantasy_points"
        assert resolve_scoring(["fantasy_points_ppr"], "std") == "fantasy_points_ppr"
    with pytest.raises(ValueError):
        resolve_scoring(["season"], "ppr")


def test_nan_points_become_null(spark):
    lines = stat_lines_frame(spark, [dict(player_id="a", week=1, recent_team="A", opponent_team="B",
                                          fantasy_points_ppr=float("nan"))])
    assert select_scoring(lines).first()["fp"] is None


def test_filter_position_case_rule(spark):
    lines = stat_lines_frame(spark, [
        dict(player_id="a", week=1, position="WR", recent_team="A", opponent_team="B"),
        dict(player_id="b", week=1, position="wr", recent_team="A", opponent_team="B"),
        dict(player_id="c", week=1, position=" WR", recent_team="A", opponent_team="B"),
    ])
    assert [r.player_id for r in filter_position(lines, "wr").collect()] == ["a"]


@pytest.mark.parametrize("columns, expected", [
    # What each scoring label gives when both tables hold only these points columns.
    ({"fantasy_points": 1.0, "fantasy_points_ppr": 2.0}, {"ppr": 2.0, "half": 1.0, "standard": 1.0}),
    ({"fantasy_points": 1.0}, {"ppr": 1.0, "half": 1.0, "standard": 1.0}),
    ({"fantasy_points_ppr": 2.0}, {"ppr": 2.0, "standard": 2.0}),
    ({"fantasy_points": 1.0, "fantasy_points_half_ppr": 3.0}, {"ppr": 1.0, "half": 3.0}),
    ({"fantasy_points": 1.0, "fantasy_points_hppr": 4.0}, {"half": 4.0}),
    ({}, {}),
])
@pytest.mark.filterwarnings("ignore:Scoring")
def test_scoring_follows_the_columns_that_tables_have(spark, sf0001, columns, expected):
    base = scratch_path(spark, "tables")
    for name in (FEED, ARCHIVE):
        table = read_table(spark, sf0001, name).drop("fantasy_points", "fantasy_points_ppr").limit(50)
        table.withColumns({c: F.lit(v) for c, v in columns.items()}).write.parquet(f"{base}/{name}.parquet")
    for scoring, points in expected.items():
        assert {r.fp for r in StatData(spark, base).slice_lines(scoring).select("fp").distinct().collect()} == {points}
    if not columns:
        with pytest.raises(ValueError, match="No points column"):
            StatData(spark, base).slice_lines("ppr")


def test_a_table_without_a_points_column_uses_its_own_stand_in(spark, sf0001):
    base = scratch_path(spark, "tables")
    read_table(spark, sf0001, FEED).withColumn("fantasy_points_ppr", F.lit(2.0)).write.parquet(f"{base}/{FEED}.parquet")
    archive = read_table(spark, sf0001, ARCHIVE).withColumn("fantasy_points", F.lit(1.0))
    archive.drop("fantasy_points_ppr").write.parquet(f"{base}/{ARCHIVE}.parquet")
    found = StatData(spark, base).slice_lines("ppr").select("source", "fp").distinct().collect()
    assert {tuple(r) for r in found} == {("current", 2.0), ("archive", 1.0)}
