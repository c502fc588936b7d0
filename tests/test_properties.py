"""Properties of the feature pipeline on real tables: row order and partition
count do not matter, slices are independent, and next-week features agree
with the training features of the week that follows."""

from __future__ import annotations

import pytest
from frames import assert_same_rows
from pyspark.sql import functions as F

from gridform import SLICE
from gridform.plans import datasets
from gridform.plans.context import StatData

FEATURES = ["fp_prev1", "fp_roll3", "fp_roll5", "fp_season_avg"]


@pytest.fixture(scope="module")
def data(spark, sf001):
    stats = StatData(spark, sf001)
    return stats.feature_lines(), stats.schedule()


def test_row_order_and_partitioning_do_not_matter(data):
    lines, games = data
    shuffled = lines.repartition(7).orderBy(F.rand(seed=5))
    for build in (datasets.training_set, lambda df: datasets.upcoming_features(df, games),
                  lambda df: datasets.training_set(df, as_coded=True)):
        assert_same_rows(build(shuffled).toPandas(), build(lines).toPandas())


def test_slices_are_independent(data):
    lines, games = data
    key = (F.col("league_id") == 1000001) & (F.col("season") == 2025) & (F.col("position") == "RB")
    whole = datasets.training_set(lines).where(key)
    alone = datasets.training_set(lines.where(key))
    assert_same_rows(alone.toPandas(), whole.toPandas())
    whole_up = datasets.upcoming_features(lines, games).where(key)
    alone_up = datasets.upcoming_features(lines.where(key), games)
    assert_same_rows(alone_up.toPandas(), whole_up.toPandas())


def test_next_week_features_match_training_rows(data):
    """Form as of cutoff t - 1 is the form a training row of week t sees, for
    players who played week t and kept their team."""
    lines, games = data
    key = (F.col("league_id") == 1000001) & (F.col("season") == 2024)
    season = lines.where(key)
    t = 12
    snapshot = datasets.next_opponents(season, games, through_week=t - 1)
    training = datasets.history_with_defense(season).where(F.col("week") == t)
    paired = snapshot.alias("s").join(
        training.alias("h"), [*SLICE, "player_id", "week", "team", "def_team"], "inner")
    assert paired.count() > 20
    for f in FEATURES:
        a, b = F.col(f"s.{f}"), F.col(f"h.{f}")
        same = (a.isNull() & b.isNull()) | (F.abs(a - b) <= 1e-9)
        assert paired.where(~F.coalesce(same, F.lit(False))).count() == 0, f
