"""Players' worth in a draft: their points above those of a replacement player."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform import SLICE
from gridform.operators.ranking import number_rows, top_n_within

STARTERS = {"QB": 1, "RB": 2, "WR": 2, "TE": 1}
"""Places in a manager's team by position; one more goes to any of ``FLEXIBLE``."""
FLEXIBLE = ("RB", "WR", "TE")
LEAGUE_SEASON = ("league_id", "season")


def draft_value_board(totals: DataFrame, managers: int = 12) -> DataFrame:
    """``totals`` (a row per slice and player with ``total_fp``) ranked over all
    positions of a league season by ``value``, the points above the best player
    whom no manager would start at the position.

    Who starts is decided among the best few of each slice, so no window holds a
    whole league, and ranks are numbered by range.
    """
    order = lambda by, *ties: [F.round(F.col(by), 6).desc(), *ties]
    places = F.create_map(*[F.lit(v) for pair in STARTERS.items() for v in pair])[F.col("position")] * managers
    # All starters and the best of the others are among these.
    most = (max(STARTERS.values()) + 1) * managers + 1
    best = top_n_within(totals, SLICE, order("total_fp", F.col("player_id")), most, "place").withColumn("fixed", F.col("place") <= places)
    flexible = best.where(~F.col("fixed") & F.col("position").isin(*FLEXIBLE))
    flexible = top_n_within(flexible, LEAGUE_SEASON, order("total_fp", F.col("player_id"), F.col("position")), managers, "flexible_place")
    row = [*SLICE, "player_id"]
    starters = best.where("fixed").select(*row).union(flexible.select(*row)).withColumn("starter", F.lit(True))
    replacements = best.join(starters, row, "left_anti").groupBy(*SLICE).agg(F.max("total_fp").alias("replacement_fp"))
    valued = (
        totals.join(starters, row, "left").join(replacements, [*SLICE], "left")
        .withColumn("starter", F.coalesce("starter", F.lit(False)))
        .withColumn("replacement_fp", F.coalesce("replacement_fp", F.lit(0.0)))
        .withColumn("value", F.col("total_fp") - F.col("replacement_fp"))
    )
    ranked = number_rows(valued, order("value", F.col("player_id"), F.col("position")), "overall_rank", LEAGUE_SEASON)
    return ranked.select(*LEAGUE_SEASON, "overall_rank", "position", "player_id", "player_name", "total_fp", "starter",
                         "replacement_fp", "value")
