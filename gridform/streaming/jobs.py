"""Streaming jobs over a data folder: the feed read as a stream, with the
curated lines and the weekly views kept current.

Each job runs the stream until everything that has arrived is applied
(``availableNow``) and returns the resulting table.  Pass ``output`` and
``checkpoint`` to keep the tables and resume later runs; by default both go to
a new folder under the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.operators.aggregates import points_allowed
from gridform.operators.filters import slice_lines
from gridform.operators.windows import defense_form, player_form_snapshot
from gridform.plans.leaderboard import weekly_leaderboards
from gridform.session import scratch_path
from gridform.sources.schema import FEED_COLUMNS, STAT_COLUMN_NAMES
from gridform.sources.tables import FEED, table_path
from gridform.streaming.feed import FEED_SCHEMA, FeedCuration, View, read_feed_stream


def as_stat_lines(feed_lines: DataFrame) -> DataFrame:
    """Feed-layout current lines in the curated stat-line layout."""
    return feed_lines.select(
        F.lit("current").alias("source"),
        *[F.col("recent_team").alias("team") if c == "team" else F.col(c) for c in STAT_COLUMN_NAMES],
    )


def run_feed_curation(spark: SparkSession, base_dir: str, views: dict[str, View] | None = None,
                      output: str | None = None, checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None) -> FeedCuration:
    """Stream the feed of ``base_dir`` into curated tables under ``output``."""
    root = output or scratch_path(spark, "feed-stream")
    curation = FeedCuration(spark, f"{root}/lines", checkpoint or f"{root}/_checkpoint",
                            f"{root}/views", views or {})
    curation.run(read_feed_stream(spark, table_path(base_dir, FEED), max_files_per_trigger))
    return curation


def _view_result(curation: FeedCuration, name: str, like: DataFrame) -> DataFrame:
    rows = curation.view(name)
    if rows is None:
        return like.limit(0)
    return rows.select(*like.columns)


def streaming_current_lines_job(spark: SparkSession, base_dir: str, output: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """The current version of every player-week, kept up to date from the stream."""
    lines = run_feed_curation(spark, base_dir, output=output, checkpoint=checkpoint).lines()
    return lines.select(*FEED_COLUMNS, "versions")


def streaming_stat_line_merge_job(spark: SparkSession, base_dir: str, output: str | None = None,
                                  checkpoint: str | None = None) -> DataFrame:
    """The curated player-week table upserted continuously from the stream."""
    lines = run_feed_curation(spark, base_dir, output=output, checkpoint=checkpoint).lines()
    return lines.select(*FEED_COLUMNS)


def _slice_view(build) -> View:
    def view(feed_lines: DataFrame) -> DataFrame:
        return build(as_stat_lines(feed_lines))
    return view


def streaming_weekly_leaderboard_job(spark: SparkSession, base_dir: str, n: int = 10, scoring: str = "ppr",
                                     output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Every weekly top-n leaderboard, kept current as lines and corrections arrive."""
    def build(lines: DataFrame) -> DataFrame:
        return weekly_leaderboards(slice_lines(lines, scoring), n)
    curation = run_feed_curation(spark, base_dir, {"weekly_leaderboard": _slice_view(build)}, output, checkpoint)
    return _view_result(curation, "weekly_leaderboard", build_like(spark, scoring, build))


def streaming_points_allowed_job(spark: SparkSession, base_dir: str, scoring: str = "ppr",
                                 output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Points allowed per defense, position and week, kept current from the stream."""
    def build(lines: DataFrame) -> DataFrame:
        return points_allowed(slice_lines(lines, scoring))
    curation = run_feed_curation(spark, base_dir, {"points_allowed": _slice_view(build)}, output, checkpoint)
    return _view_result(curation, "points_allowed", build_like(spark, scoring, build))


def streaming_defense_form_job(spark: SparkSession, base_dir: str, scoring: str = "ppr",
                               output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Rolling defense-versus-position form, refreshed for every slice a late or
    corrected line touches."""
    def build(lines: DataFrame) -> DataFrame:
        return defense_form(points_allowed(slice_lines(lines, scoring)))
    curation = run_feed_curation(spark, base_dir, {"defense_form": _slice_view(build)}, output, checkpoint)
    return _view_result(curation, "defense_form", build_like(spark, scoring, build))


def streaming_player_form_job(spark: SparkSession, base_dir: str, scoring: str = "ppr",
                              output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Each player's current form snapshot; the cutoff moves as new weeks arrive."""
    def build(lines: DataFrame) -> DataFrame:
        return player_form_snapshot(slice_lines(lines, scoring))
    curation = run_feed_curation(spark, base_dir, {"player_form": _slice_view(build)}, output, checkpoint)
    return _view_result(curation, "player_form", build_like(spark, scoring, build))


def build_like(spark: SparkSession, scoring: str, build) -> DataFrame:
    """An empty frame with a view's columns, in order."""
    empty = spark.createDataFrame([], FEED_SCHEMA)
    return build(as_stat_lines(empty))
