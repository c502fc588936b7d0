"""Jobs over a data folder that expose the feature pipeline's tables.

Each ``*_job`` takes ``(spark, base_dir)`` plus keyword parameters and returns
a lazy DataFrame covering every league, season and position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform import SLICE
from gridform.functions.scoring import select_scoring
from gridform.operators import aggregates as agg
from gridform.operators import filters, joins, windows
from gridform.operators.defense_rating import schedule_adjusted_defense
from gridform.operators.kickoff_form import form_known_at_kickoff
from gridform.operators.ranking import rank_within, total_order
from gridform.operators.role_periods import player_role_periods
from gridform.operators.usage import SHARES, player_usage_share
from gridform.plans import datasets
from gridform.plans.context import StatData
from gridform.session import work_dir


def select_scoring_job(spark: SparkSession, base_dir: str, scoring: str = "ppr") -> DataFrame:
    """Every stat line's points under ``scoring`` and the column they come from."""
    lines = select_scoring(StatData(spark, base_dir).lines(), scoring)
    return lines.select("league_id", "player_id", "season", "week", "position", "points_column", "fp")


def filter_position_job(spark: SparkSession, base_dir: str, position: str = "WR") -> DataFrame:
    """Stat lines of one position (argument upper-cased, stored values exact)."""
    lines = filters.filter_position(StatData(spark, base_dir).lines(), position)
    return lines.select("league_id", "player_id", "season", "week", "position")


def filter_week_job(spark: SparkSession, base_dir: str, week: int | None = None) -> DataFrame:
    """Lines of one week per slice; by default each slice's latest week."""
    lines = filters.filter_week(StatData(spark, base_dir).feature_lines(), week)
    return lines.select(*SLICE, "player_id", "week")


def history_through_job(spark: SparkSession, base_dir: str, through_week: int | None = None,
                        scoring: str = "ppr") -> DataFrame:
    """Slice lines up to each slice's cutoff, with their points."""
    lines = filters.history_through(StatData(spark, base_dir).feature_lines(scoring), through_week)
    return lines.select(*SLICE, "player_id", "week", "fp")


def latest_week_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest week with data and the week to project, per slice."""
    return agg.latest_week(StatData(spark, base_dir).slice_lines())


def available_positions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stored position values of each league season."""
    lines = StatData(spark, base_dir).lines()
    return agg.available_values(lines, "position", ["league_id", "season"])


def available_weeks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct weeks with data of each slice."""
    return agg.available_values(StatData(spark, base_dir).slice_lines(), "week", list(SLICE))


def points_allowed_job(spark: SparkSession, base_dir: str, scoring: str = "ppr") -> DataFrame:
    """Points each defense gave up to each position in each week."""
    return agg.points_allowed(StatData(spark, base_dir).slice_lines(scoring))


def defense_form_job(spark: SparkSession, base_dir: str, scoring: str = "ppr") -> DataFrame:
    """Rolling defense-versus-position form, each defense on its own games."""
    return windows.defense_form(agg.points_allowed(StatData(spark, base_dir).slice_lines(scoring)))


def defense_form_as_coded_job(spark: SparkSession, base_dir: str, scoring: str = "ppr") -> DataFrame:
    """Defense form with the legacy windows that run across defenses."""
    allowed = agg.points_allowed(StatData(spark, base_dir).slice_lines(scoring))
    return windows.defense_form(allowed, as_coded=True)


def latest_defense_form_job(spark: SparkSession, base_dir: str, scoring: str = "ppr",
                            through_week: int | None = None) -> DataFrame:
    """Each defense's form as of the cutoff, including its last game."""
    lines = StatData(spark, base_dir).feature_lines(scoring)
    return windows.latest_defense_form(agg.points_allowed(lines), lines, through_week)


def latest_defense_form_as_coded_job(spark: SparkSession, base_dir: str, scoring: str = "ppr",
                                     through_week: int | None = None) -> DataFrame:
    """Defense form for next week as the legacy code builds it (one game stale)."""
    lines = StatData(spark, base_dir).feature_lines(scoring)
    return windows.latest_defense_form(agg.points_allowed(lines), lines, through_week, as_coded=True)


def player_form_history_job(spark: SparkSession, base_dir: str, scoring: str = "ppr") -> DataFrame:
    """Every player-game with the form from strictly earlier games."""
    return windows.player_form_history(StatData(spark, base_dir).slice_lines(scoring))


def player_form_snapshot_job(spark: SparkSession, base_dir: str, scoring: str = "ppr",
                             through_week: int | None = None) -> DataFrame:
    """Each player's current form as of the cutoff."""
    return windows.player_form_snapshot(StatData(spark, base_dir).feature_lines(scoring), through_week)


def target_labels_job(spark: SparkSession, base_dir: str, scoring: str = "ppr") -> DataFrame:
    """Actual points and opponent of every game from week 2 on."""
    return filters.target_labels(StatData(spark, base_dir).slice_lines(scoring))


def schedule_opponents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both sides of every game as team and opposing-defense rows."""
    return joins.schedule_opponents(StatData(spark, base_dir).schedule())


def upcoming_games_job(spark: SparkSession, base_dir: str, through_week: int | None = None) -> DataFrame:
    """Next week's games of every slice."""
    data = StatData(spark, base_dir)
    return joins.upcoming_games(joins.schedule_opponents(data.schedule()), data.feature_lines(), through_week)


def join_defense_form_job(spark: SparkSession, base_dir: str, scoring: str = "ppr") -> DataFrame:
    """Every player-game with the opposing defense's form, nothing dropped."""
    return datasets.history_with_defense(StatData(spark, base_dir).feature_lines(scoring))


def join_next_opponent_job(spark: SparkSession, base_dir: str, scoring: str = "ppr",
                           through_week: int | None = None) -> DataFrame:
    """Each player's current form paired with next week's opponent."""
    data = StatData(spark, base_dir)
    return datasets.next_opponents(data.feature_lines(scoring), data.schedule(), through_week)


def training_set_job(spark: SparkSession, base_dir: str, scoring: str = "ppr") -> DataFrame:
    """Point-in-time training rows of every slice."""
    return datasets.training_set(StatData(spark, base_dir).feature_lines(scoring))


def training_set_as_coded_job(spark: SparkSession, base_dir: str, scoring: str = "ppr") -> DataFrame:
    """Training rows with the legacy cross-defense windows."""
    return datasets.training_set(StatData(spark, base_dir).feature_lines(scoring), as_coded=True)


def upcoming_features_job(spark: SparkSession, base_dir: str, scoring: str = "ppr",
                          through_week: int | None = None) -> DataFrame:
    """Feature rows for every slice's next week."""
    data = StatData(spark, base_dir)
    return datasets.upcoming_features(data.feature_lines(scoring), data.schedule(), through_week)


def upcoming_features_as_coded_job(spark: SparkSession, base_dir: str, scoring: str = "ppr",
                                   through_week: int | None = None) -> DataFrame:
    """Next week's feature rows with one-game-stale legacy defense features."""
    data = StatData(spark, base_dir)
    return datasets.upcoming_features(data.feature_lines(scoring), data.schedule(), through_week, as_coded=True)


def upcoming_matchups_job(spark: SparkSession, base_dir: str, scoring: str = "ppr",
                          through_week: int | None = None) -> DataFrame:
    """Next week's games with the current form of each opposing defense."""
    data = StatData(spark, base_dir)
    return datasets.upcoming_matchups(data.feature_lines(scoring), data.schedule(), through_week)


def defense_matchup_rankings_job(spark: SparkSession, base_dir: str, scoring: str = "ppr",
                                 through_week: int | None = None) -> DataFrame:
    """Defenses of each slice ranked by points allowed over their last three games."""
    form = latest_defense_form_job(spark, base_dir, scoring, through_week)
    return rank_within(form, list(SLICE), total_order("def_fp_roll3", "def_team"))


def defense_season_totals_job(spark: SparkSession, base_dir: str, scoring: str = "ppr") -> DataFrame:
    """Season totals of points allowed per defense and position, ranked by average."""
    allowed = agg.points_allowed(StatData(spark, base_dir).slice_lines(scoring))
    totals = allowed.groupBy(*SLICE, "def_team").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("def_fp_allowed").alias("total_allowed"),
    ).withColumn("avg_allowed", F.col("total_allowed") / F.col("games"))
    return rank_within(totals, list(SLICE), total_order("avg_allowed", "def_team"))


def weekly_position_summary_job(spark: SparkSession, base_dir: str, scoring: str = "ppr") -> DataFrame:
    """Weekly lines, players and points per slice."""
    return agg.weekly_position_summary(StatData(spark, base_dir).slice_lines(scoring))


def slice_inventory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and coverage of every slice."""
    return agg.slice_inventory(StatData(spark, base_dir).slice_lines())


def player_team_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weeks where a player appears for a different team than in the previous game."""
    return windows.player_team_changes(StatData(spark, base_dir).slice_lines())


def weekly_form_replay_job(spark: SparkSession, base_dir: str, scoring: str = "ppr") -> DataFrame:
    """Form snapshots of every player as of every week of the season."""
    return windows.weekly_form_replay(StatData(spark, base_dir).feature_lines(scoring))


def approx_points_percentiles_job(spark: SparkSession, base_dir: str, scoring: str = "ppr") -> DataFrame:
    """Approximate points percentiles per slice and week."""
    return agg.approx_points_percentiles(StatData(spark, base_dir).slice_lines(scoring))


def approx_distinct_players_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct players per league and season."""
    return agg.approx_distinct_players(StatData(spark, base_dir).lines())


def player_consistency(lines: DataFrame) -> DataFrame:
    """Per slice and player: games, mean points, their sample standard deviation
    (null with one scored game), floor and ceiling weeks, and the coefficient of
    variation; null points count as games but not as scores."""
    return lines.groupBy(*SLICE, "player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count("fp").alias("scored_games"),
        F.avg("fp").alias("avg_fp"),
        F.stddev_samp("fp").alias("stddev_fp"),
        F.min("fp").alias("floor_fp"),
        F.max("fp").alias("ceiling_fp"),
    ).withColumn(
        "cv_fp", F.when(F.col("avg_fp") != 0, F.col("stddev_fp") / F.col("avg_fp"))
    )


def player_consistency_job(spark: SparkSession, base_dir: str, scoring: str = "ppr") -> DataFrame:
    """How steady each player's weekly points are, for start/sit decisions."""
    return player_consistency(StatData(spark, base_dir).slice_lines(scoring))


def bye_weeks(games: DataFrame) -> DataFrame:
    """Regular-season weeks in which a team has no game, per league season.

    The week range of a league season is its first to last regular-season week;
    a team's rest weeks are the weeks of that range without a game of it (each
    team expands its own range, so no teams-by-weeks product is formed)."""
    regular = games.dropDuplicates().where(F.col("game_type") == "REG")
    sides = regular.select("league_id", "season", "week",
                           F.explode(F.array("home_team", "away_team")).alias("team")).where(F.col("team").isNotNull())
    ranges = regular.groupBy("league_id", "season").agg(F.min("week").alias("_first"), F.max("week").alias("_last"))
    teams = sides.select("league_id", "season", "team").distinct().join(ranges, ["league_id", "season"])
    weeks = teams.select("league_id", "season", "team",
                         F.explode(F.sequence(F.col("_first"), F.col("_last"))).alias("week"))
    return weeks.join(sides.select("league_id", "season", "team", "week"),
                      ["league_id", "season", "team", "week"], "left_anti")


def bye_week_calendar_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rest weeks of every team in every league season's regular season."""
    return bye_weeks(StatData(spark, base_dir).schedule())


def defense_trend(allowed: DataFrame) -> DataFrame:
    """Per slice and defense: mean points allowed in the first and second half of
    the slice's weeks (split at the midpoint of its first and last week) and the
    change between them; a half without games is null."""
    bounds = allowed.groupBy(*SLICE).agg(
        F.floor((F.min("week") + F.max("week")) / 2).cast("int").alias("mid_week"))
    x = F.col("def_fp_allowed")
    first = F.col("week") <= F.col("mid_week")
    return (
        allowed.join(bounds, list(SLICE), "inner")
        .groupBy(*SLICE, "def_team")
        .agg(
            F.max("mid_week").alias("mid_week"),
            F.count(F.when(first, 1)).alias("first_games"),
            F.count(F.when(~first, 1)).alias("second_games"),
            F.avg(F.when(first, x)).alias("first_half_avg"),
            F.avg(F.when(~first, x)).alias("second_half_avg"),
        )
        .withColumn("change", F.col("second_half_avg") - F.col("first_half_avg"))
    )


def defense_trend_job(spark: SparkSession, base_dir: str, scoring: str = "ppr") -> DataFrame:
    """Whether each defense has been allowing more or fewer points to a position
    as the season went on."""
    return defense_trend(agg.points_allowed(StatData(spark, base_dir).feature_lines(scoring)))


def player_usage_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player's weekly share of the team's targets, receptions and rushes at
    the position, and its change, to spot new roles."""
    work_dir(spark)
    lines = StatData(spark, base_dir).slice_lines()
    return player_usage_share(
        lines.select(*SLICE, "player_id", "week", "player_name", "team", *SHARES.values()).checkpoint())


def form_known_at_kickoff_job(spark: SparkSession, base_dir: str, scoring: str = "ppr") -> DataFrame:
    """Each player's form as the feed showed it at kickoff."""
    tables = StatData(spark, base_dir).tables
    return form_known_at_kickoff(tables.feed, tables.schedule, scoring)


def schedule_adjusted_defense_job(spark: SparkSession, base_dir: str, scoring: str = "ppr") -> DataFrame:
    """Points each defense allows to a position, corrected for the offenses faced."""
    return schedule_adjusted_defense(StatData(spark, base_dir).slice_lines(scoring))


def player_role_periods_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player's season cut where the workload changed."""
    return player_role_periods(StatData(spark, base_dir).slice_lines())
