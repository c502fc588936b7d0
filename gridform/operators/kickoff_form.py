"""Player form as it was known when a game kicked off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform import LINE_KEY, POSITIONS, SLICE
from gridform.functions.scoring import select_scoring
from gridform.operators.versions import current_versions


def form_known_at_kickoff(feed: DataFrame, games: DataFrame, scoring: str = "ppr") -> DataFrame:
    """For every current line with a scheduled game: the player's form from earlier
    weeks, each in the version that the feed had delivered before kickoff.

    Later corrections and late deliveries change nothing, so the rows can train or
    audit a model without leaks.  An earlier week counts if that version has the
    line's position.  A player's versions of one season travel as one array, so the
    join gives one row per line and no pairs of games are sorted.
    """
    scored = select_scoring(feed, scoring)
    current = current_versions(scored.select(*LINE_KEY, "position", "game_id", "updated_at", "fp"), with_versions=False)
    kickoffs = games.select("game_id", "kickoff_at").distinct()
    targets = current.where(F.col("position").isin(*POSITIONS)).join(kickoffs, "game_id").select(
        *SLICE, "player_id", "week", "kickoff_at", F.col("fp").alias("target_fp"))
    player = ["league_id", "season", "player_id"]
    delivered = scored.repartition(*player).select(
        *player, F.col("week").alias("_week"), F.col("position").alias("_position"),
        F.col("updated_at").alias("_at"), F.col("fp").alias("_fp")).distinct()
    until = F.lead("_at").over(Window.partitionBy(*player, "_week").orderBy("_at"))
    season = delivered.withColumn("_until", until).groupBy(*player).agg(
        F.collect_list(F.struct("_week", "_at", "_until", "_position", "_fp")).alias("_versions"))

    kickoff = F.col("kickoff_at")
    known = F.filter("_versions", lambda v: (
        (v["_week"] < F.col("week")) & (v["_at"] < kickoff) & (v["_until"].isNull() | (v["_until"] >= kickoff))
        & (v["_position"] == F.col("position"))))
    latest_first = F.sort_array(F.transform(known, lambda v: F.struct(v["_week"], v["_fp"])), asc=False)
    form = targets.join(season, player, "left").withColumn(
        "_known", F.coalesce(F.transform(latest_first, lambda game: game["_fp"]), F.array().cast("array<double>")))
    return form.select(
        *SLICE, "player_id", "week", "kickoff_at", F.size("_known").cast("long").alias("known_games"),
        F.get("_known", F.lit(0)).alias("fp_prev1"), _mean(F.slice("_known", 1, 3)).alias("fp_roll3"),
        _mean(F.slice("_known", 1, 5)).alias("fp_roll5"), _mean(F.col("_known")).alias("fp_season_avg"), "target_fp")


def _mean(values: Column) -> Column:
    """The mean of an array's known values, null if there are none."""
    known = F.filter(values, lambda x: x.isNotNull())
    return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda a, b: a + b) / F.size(known))
