"""Points allowed by each defense, corrected for the offenses it has faced."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridform import SLICE


def _rate(games: pd.DataFrame) -> pd.DataFrame:
    """Solve one slice's normal equations for the level, offenses and defenses."""
    offense = pd.factorize(games["team"], use_na_sentinel=False)[0]
    defense, names = pd.factorize(games["def_team"])
    y = games["points"].to_numpy(dtype=np.float64)
    first_defense = 1 + offense.max() + 1
    size = first_defense + len(names)
    terms = np.stack([np.zeros(len(y), dtype=np.int64), 1 + offense, first_defense + defense])
    left, right = np.diag(np.r_[0.0, np.ones(size - 1)]), np.zeros(size)
    for term in terms:
        np.add.at(right, term, y)
        for other in terms:
            np.add.at(left, (term, other), 1.0)
    solved = np.linalg.solve(left, right)
    played = np.bincount(defense)
    return pd.DataFrame({
        **{k: games[k].iloc[0] for k in SLICE}, "def_team": names, "games": played,
        "raw_allowed": np.bincount(defense, y) / played, "adjusted_allowed": solved[0] + solved[first_defense:]})


def schedule_adjusted_defense(lines: DataFrame) -> DataFrame:
    """Per slice and defense: games, mean points allowed, and the points it would
    allow an average offense.

    A game's points are modelled as level + offense + defense, fitted by least
    squares with the squares of all offense and defense terms as a penalty, which
    makes the solution unique.  Spark sums the lines to one row a game; a slice's
    games are bounded by its schedule, not by its players, so one task solves it.
    """
    games = lines.where(F.col("opponent_team").isNotNull()).groupBy(
        *SLICE, "team", F.col("opponent_team").alias("def_team"), "week").agg(
        F.coalesce(F.sum("fp"), F.lit(0.0)).alias("points"))
    schema = T.StructType([games.schema[k] for k in (*SLICE, "def_team")] + [
        T.StructField("games", T.LongType()), T.StructField("raw_allowed", T.DoubleType()),
        T.StructField("adjusted_allowed", T.DoubleType())])
    return games.groupBy(*SLICE).applyInPandas(_rate, schema)
