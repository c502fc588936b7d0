"""gridform: weekly fantasy-football analytics on Spark.

The package turns raw weekly stat feeds and game schedules into leaderboards,
point-in-time player and defense features, and per-slice points projections.
Every operator is a function from DataFrames to DataFrames, so a job covers all
leagues, seasons and positions ("slices") in one plan and chains with
``DataFrame.transform``.
"""

SLICE = ("league_id", "season", "position")
"""A slice is one league season at one position; every group, window and join
of the feature pipeline is keyed by it."""

LINE_KEY = ("league_id", "player_id", "season", "week")
"""Key of one player's stat line for one week."""

POSITIONS = ("QB", "RB", "WR", "TE")
"""Positions the leaderboards and models cover, compared exactly as stored."""

def _ship_by_value() -> None:
    """Serialise this package's functions by value into Spark tasks, so the
    Arrow-batched helpers run on executors that do not have it installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

__all__ = ["SLICE", "LINE_KEY", "POSITIONS"]
