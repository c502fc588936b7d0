"""Next-week points projections: training, scoring, reports and backtests.

Every job fits one forest per slice (league, season, position) through
:class:`gridform.model.slices.SliceForests`, so all slices train in one Spark
job.  The single-slice projection chooses its league and season first, so only
their stat lines are read.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform import POSITIONS, SLICE
from gridform.functions.scoring import points
from gridform.functions.text import two_decimals_text
from gridform.model.forest import ForestParams
from gridform.model.slices import PREDICTION, SliceForests, complete_rows, mean_abs_error
from gridform.operators.aggregates import available_values, latest_week
from gridform.operators.joins import schedule_opponents, upcoming_games
from gridform.operators.ranking import check_n, points_order, rank_within, top_n, top_n_within
from gridform.plans import datasets
from gridform.plans.context import FEATURE_LINE_COLUMNS, StatData
from gridform.plans.curation import league_scoring_resolution, stat_points_columns, warn_fallbacks
from gridform.plans.leaderboard import DEFAULT_LEAGUE
from gridform.session import scratch_path, work_dir
from gridform.sources.text_sink import fixed_width_lines, write_text

log = logging.getLogger(__name__)

PROJECTION_COLUMNS = (*datasets.UPCOMING_COLUMNS, PREDICTION, "predicted_week")
EMPTY_PROJECTION = "No projection data available."


@dataclass
class Projection:
    """Slice models with the training rows, the next-week rows and the
    projections.  Models exist for the slices that have next-week rows to score."""

    models: SliceForests
    training: DataFrame
    upcoming: DataFrame
    scored: DataFrame

    def in_sample_error(self) -> DataFrame:
        """Per slice: training rows and mean absolute error on them (fit, not
        forecast accuracy)."""
        fitted = self.models.predict(self.training, PREDICTION)
        return mean_abs_error(fitted).withColumnRenamed("rows", "training_rows")


def project(lines: DataFrame, games: DataFrame, params: ForestParams = ForestParams(),
            as_coded: bool = False, through_week: int | None = None,
            training: DataFrame | None = None) -> Projection:
    """Train every slice's forest on its training rows and score its next-week
    feature rows (rows with a missing feature are left out).  ``training`` may
    pass the already built training rows of ``lines``."""
    work_dir(lines.sparkSession)
    if training is None:
        training = datasets.training_set(lines, as_coded=as_coded).checkpoint()
    upcoming = complete_rows(datasets.upcoming_features(lines, games, through_week, as_coded=as_coded)).checkpoint()
    # Only slices with next-week rows to score need a model.
    needed = training.join(upcoming.select(*SLICE).distinct(), list(SLICE), "left_semi")
    models = SliceForests.fit(needed, params)
    scored = models.predict(upcoming).withColumn("predicted_week", F.col("week").cast("int"))
    return Projection(models, training, upcoming, scored.select(*PROJECTION_COLUMNS))


def top_projections(scored: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest projections of every slice, ranked 1..n (ties by player)."""
    return top_n_within(scored, list(SLICE), points_order(PREDICTION), n)


def projection_report(rows: DataFrame) -> DataFrame:
    """Projections as a display table: rank, player, pos, team, week, pred_fp
    (two decimals, the exact binary value rounded half to even)."""
    ranked = rank_within(rows, list(SLICE), points_order(PREDICTION))
    return ranked.select(
        F.col("rank").cast("int"),
        F.col("player_name").alias("player"),
        F.upper("position").alias("pos"),
        "team",
        F.col("predicted_week").cast("int").alias("week"),
        two_decimals_text(F.col(PREDICTION)).alias("pred_fp"),
    )


# --- single-slice projection ------------------------------------------------


def project_slice(lines: DataFrame, games: DataFrame, league_id: int, season: int, position: str = "WR",
                  n: int = 10, params: ForestParams = ForestParams(), as_coded: bool = False) -> DataFrame:
    """Train on one league season's games so far at ``position`` and return the
    ``n`` players projected to score most next week.

    Raises ``ValueError`` for a position without lines (naming those present),
    a slice without training rows, or a next week without scheduled games.
    """
    n = check_n(n)
    season_lines = lines.where((F.col("league_id") == int(league_id)) & (F.col("season") == int(season)))
    in_slice = season_lines.where(F.col("position") == position.upper())
    cutoff = in_slice.agg(F.max("week").alias("w")).first()["w"]
    if cutoff is None:
        present = [r["position"] for r in available_values(season_lines, "position", []).collect()]
        raise ValueError(f"No rows for position {position.upper()!r} in league {league_id} season {season}. "
                         f"Positions present: {present}")
    work_dir(lines.sparkSession)
    training = datasets.training_set(in_slice, as_coded=as_coded).checkpoint()
    if training.limit(1).count() == 0:
        raise ValueError(f"No training rows for league {league_id} season {season} position {position.upper()}.")
    games_next = upcoming_games(schedule_opponents(games), in_slice)
    if games_next.limit(1).count() == 0:
        raise ValueError(f"No scheduled games for league {league_id} season {season} week {cutoff + 1}.")
    result = project(in_slice, games, params, as_coded=as_coded, training=training)
    for row in result.in_sample_error().collect():
        log.warning("In-sample mean absolute error for %s: %.4f over %d rows",
                 tuple(row[k] for k in SLICE), row["mae"], row["training_rows"])
    return top_n(result.scored, points_order(PREDICTION), n)


def _slice_data(spark: SparkSession, base_dir: str, scoring: str) -> tuple[DataFrame, DataFrame]:
    data = StatData(spark, base_dir)
    return data.feature_lines(scoring), data.schedule()


def default_slice(lines: DataFrame, league_id: int | None, season: int | None,
                  position: str) -> tuple[int, int]:
    """Fill a missing season with the latest season in the data and a missing
    league with that season's busiest league (most lines) at ``position``."""
    if season is None:
        season = lines.agg(F.max("season").alias("s")).first()["s"]
    if league_id is None:
        busiest = (
            lines.where((F.col("season") == int(season)) & (F.col("position") == position.upper()))
            .groupBy("league_id").agg(F.count(F.lit(1)).alias("lines"))
            .orderBy(F.desc("lines"), "league_id").first()
        )
        league_id = busiest["league_id"] if busiest else DEFAULT_LEAGUE
        log.warning("Projecting league %s season %s", league_id, season)
    return int(league_id), int(season)


def _project_one(spark: SparkSession, base_dir: str, league_id: int | None, season: int | None, position: str,
                 scoring: str, n: int, as_coded: bool = False) -> DataFrame:
    data = StatData(spark, base_dir)
    league_id, season = default_slice(data.slice_lines(scoring), league_id, season, position)
    lines = data.feature_lines(scoring, league_id, season)
    return project_slice(lines, data.schedule(), league_id, season, position, n, as_coded=as_coded)


def project_top_players_job(spark: SparkSession, base_dir: str, league_id: int | None = None,
                            season: int | None = None, position: str = "WR", scoring: str = "ppr",
                            n: int = 10) -> DataFrame:
    """The players of one slice projected to score most next week.  Without a
    league or season, the latest season's busiest league at the position."""
    return _project_one(spark, base_dir, league_id, season, position, scoring, n)


def project_top_players_as_coded_job(spark: SparkSession, base_dir: str, league_id: int | None = None,
                                     season: int | None = None, position: str = "WR", scoring: str = "ppr",
                                     n: int = 10) -> DataFrame:
    """The single-slice projection trained and scored with legacy defense features."""
    return _project_one(spark, base_dir, league_id, season, position, scoring, n, as_coded=True)


def projection_report_job(spark: SparkSession, base_dir: str, league_id: int | None = None,
                          season: int | None = None, position: str = "WR", scoring: str = "ppr",
                          n: int = 10) -> DataFrame:
    """The single-slice projection as a ranked display table."""
    return projection_report(project_top_players_job(spark, base_dir, league_id, season, position, scoring, n))


def projection_text_export_job(spark: SparkSession, base_dir: str, output: str | None = None,
                               league_id: int | None = None, season: int | None = None,
                               position: str = "WR", scoring: str = "ppr", n: int = 10) -> DataFrame:
    """Train, project and save the ranked table as aligned text at ``output``
    (``projections.txt`` in the work folder by default); nothing is written when the
    projection fails."""
    report = projection_report_job(spark, base_dir, league_id, season, position, scoring, n)
    text = fixed_width_lines(report, order_by=["rank"], empty_message=EMPTY_PROJECTION)
    text = text.checkpoint()
    log.info("Wrote %s", write_text(text, output or f"{work_dir(spark)}/projections.txt"))
    return text


# --- all slices ------------------------------------------------------------------


def skipped_slices(lines: DataFrame, result: Projection) -> DataFrame:
    """Slices without a projection, with the reason (no training rows, or no
    games next week)."""
    trained = result.training.select(*SLICE).distinct().withColumn("_trained", F.lit(True))
    scheduled = result.upcoming.select(*SLICE).distinct().withColumn("_scheduled", F.lit(True))
    return (
        latest_week(lines).join(trained, list(SLICE), "left").join(scheduled, list(SLICE), "left")
        .where(F.col("_trained").isNull() | F.col("_scheduled").isNull())
        .select(*SLICE, F.when(F.col("_trained").isNull(), "no_training_rows")
                .otherwise("no_next_week_features").alias("reason"))
    )


def project_all(lines: DataFrame, games: DataFrame, n: int = 10, params: ForestParams = ForestParams(),
                skipped: str | None = None) -> DataFrame:
    """Top-n next-week projections of every slice, one model per slice.  Slices
    without a projection are listed, with the reason, in a table at ``skipped``
    (a new folder under the work folder by default)."""
    result = project(lines, games, params)
    target = skipped or scratch_path(lines.sparkSession, "skipped-slices")
    skipped_slices(lines, result).write.parquet(target)
    for row in lines.sparkSession.read.parquet(target).groupBy("reason").count().orderBy("reason").collect():
        log.warning("Skipped %d slices (%s), listed in %s", row["count"], row["reason"], target)
    return top_projections(result.scored, n)


def project_all_slices_job(spark: SparkSession, base_dir: str, scoring: str = "ppr", n: int = 10) -> DataFrame:
    """Next-week top-n projections of every slice."""
    lines, games = _slice_data(spark, base_dir, scoring)
    return project_all(lines, games, n)


def league_lines(lines: DataFrame, resolution: DataFrame) -> DataFrame:
    """Slice lines with ``fp`` from each league's own scoring (``ppr`` for leagues
    missing from the directory) and ``points_column`` naming it."""
    chosen = F.coalesce(F.col("_points_column"), F.lit("fantasy_points_ppr"))
    return (
        lines.where(F.col("position").isin(*POSITIONS))
        .join(resolution.select("league_id", F.col("points_column").alias("_points_column")), "league_id", "left")
        .withColumn("points_column", chosen)
        .withColumn("fp", F.when(chosen == "fantasy_points_ppr", points("fantasy_points_ppr"))
                    .otherwise(points("fantasy_points")))
        .drop("_points_column")
    )


def league_default_projections_job(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Next-week projections of every league under its own configured scoring."""
    data = StatData(spark, base_dir)
    resolution = league_scoring_resolution(data.tables.leagues, stat_points_columns(spark, base_dir))
    warn_fallbacks(resolution)
    work_dir(spark)
    lines = league_lines(data.lines(), resolution).select(*FEATURE_LINE_COLUMNS, "points_column").checkpoint()
    ranked = project_all(lines, data.schedule(), n)
    columns = lines.select("league_id", "points_column").distinct()
    return ranked.join(columns, "league_id", "left").select(*PROJECTION_COLUMNS, "rank", "points_column")


# --- model inspection -----------------------------------------------------------


def _kept_models(training: DataFrame, output: str | None, params: ForestParams = ForestParams()) -> SliceForests:
    """Every slice's forest, kept for later scoring."""
    target = output or scratch_path(training.sparkSession, "points-forests")
    models = SliceForests.fit(training, params, path=target)
    log.warning("Kept the fitted models in %s", target)
    return models


def fit_forest_job(spark: SparkSession, base_dir: str, scoring: str = "ppr", num_trees: int = 400,
                   max_depth: int = 8, seed: int = 42, output: str | None = None) -> DataFrame:
    """Fit every slice's forest, keep the models at ``output`` (a new folder under
    the work folder by default) and describe them (rows, settings, features, label)."""
    params = ForestParams(num_trees=num_trees, max_depth=max_depth, seed=seed)
    training = datasets.training_set(StatData(spark, base_dir).feature_lines(scoring)).checkpoint()
    return _kept_models(training, output, params).describe().drop("cutoff_week")


def train_projection_model_job(spark: SparkSession, base_dir: str, scoring: str = "ppr",
                               output: str | None = None) -> DataFrame:
    """Fit every slice's forest, keep the models at ``output`` (a new folder under
    the work folder by default) and report their in-sample error."""
    lines, games = _slice_data(spark, base_dir, scoring)
    training = datasets.training_set(lines).checkpoint()
    models = _kept_models(training, output)
    error = mean_abs_error(models.predict(training)).withColumnRenamed("rows", "training_rows")
    return error.join(latest_week(lines), list(SLICE), "inner").select(
        *SLICE, "training_rows", "max_week", "mae")


def predict_points_job(spark: SparkSession, base_dir: str, scoring: str = "ppr",
                       models: str | None = None) -> DataFrame:
    """Score every slice's next-week feature rows with its forest: the kept ones
    at ``models``, or newly fitted ones."""
    lines, games = _slice_data(spark, base_dir, scoring)
    if models is None:
        return project(lines, games).scored
    scored = SliceForests.load(spark, models).predict(datasets.upcoming_features(lines, games))
    return scored.withColumn("predicted_week", F.col("week").cast("int")).select(*PROJECTION_COLUMNS)


def feature_importances_job(spark: SparkSession, base_dir: str, scoring: str = "ppr") -> DataFrame:
    """Impurity-based importance of each feature in each slice's forest."""
    training = datasets.training_set(StatData(spark, base_dir).feature_lines(scoring)).checkpoint()
    return SliceForests.fit(training, keep_trees=False).importances()


def mean_abs_error_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute error per slice of a naive projection (twice the last game's
    points) on the training rows; the same measure serves real predictions."""
    training = datasets.training_set(StatData(spark, base_dir).feature_lines("ppr"))
    naive = training.withColumn(PREDICTION, 2 * F.col("fp_prev1"))
    return mean_abs_error(naive)


# --- walk-forward backtest ---------------------------------------------------------


FORECAST = (*SLICE, "forecast_week")


def walk_forward(lines: DataFrame, params: ForestParams = ForestParams()) -> tuple[DataFrame, DataFrame]:
    """Walk forward through each season: for every slice and week t with training
    rows at or before t and at t + 1, fit on rows of weeks <= t and forecast the
    rows of week t + 1 (whose features use only earlier games).

    Returns the forecast rows with their predictions, and the rows that each
    forecast was fitted on."""
    work_dir(lines.sparkSession)
    training = datasets.training_set(lines).checkpoint()
    weeks = training.select(*SLICE, F.col("week").alias("forecast_week")).distinct()
    first = training.groupBy(*SLICE).agg(F.min("week").alias("_first"))
    forecasts = weeks.join(first, list(SLICE)).where(F.col("forecast_week") > F.col("_first")).drop("_first")
    last = training.groupBy(*SLICE).agg(F.max("week").alias("_last"))
    expanded = (
        training.join(last, list(SLICE))
        .withColumn("forecast_week", F.explode(F.sequence(F.col("week") + 1, F.col("_last"))))
        .where(F.col("forecast_week") > F.col("week"))
        .join(forecasts, list(FORECAST), "left_semi")
        .drop("_last")
    )
    models = SliceForests.fit(expanded, params, by=FORECAST)
    targets = training.withColumn("forecast_week", F.col("week")).join(forecasts, list(FORECAST), "left_semi")
    return models.predict(targets), expanded


def backtest(lines: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """Size and mean absolute error of every :func:`walk_forward` forecast."""
    scored, fitted_on = walk_forward(lines, params)
    error = mean_abs_error(scored, by=FORECAST).withColumnRenamed("rows", "scored_rows")
    sizes = fitted_on.groupBy(*FORECAST).agg(F.count(F.lit(1)).alias("train_rows"))
    return error.join(sizes, list(FORECAST), "inner").select(
        *SLICE, F.col("forecast_week").alias("week"), "train_rows", "scored_rows", "mae")


def projection_backtest_job(spark: SparkSession, base_dir: str, scoring: str = "ppr") -> DataFrame:
    """Out-of-sample error of walk-forward forecasts for every slice and week."""
    return backtest(StatData(spark, base_dir).feature_lines(scoring))


__all__ = ["project", "project_slice", "project_all", "projection_report", "backtest", "walk_forward"]
