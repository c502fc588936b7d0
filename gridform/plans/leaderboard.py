"""Weekly and season leaderboards, and their plain-text exports.

A single leaderboard is a pruned, filtered scan ending in a top-k
(``TakeOrderedAndProject``).  The all-slice variants rank every league, season,
position and week in one window pass whose group limit is applied on the map
side, so the shuffle carries at most n rows per group and input partition.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform import POSITIONS, SLICE
from gridform.functions.positions import ALL_METRICS, base_columns, metrics_for, position_metric_columns
from gridform.functions.scoring import points, resolve_scoring
from gridform.operators.aggregates import available_values
from gridform.operators.board_history import leaderboard_history
from gridform.operators.draft_value import draft_value_board
from gridform.operators.filters import filter_position
from gridform.operators.ranking import check_n, number_rows, points_order, top_n, top_n_within, total_order
from gridform.plans.context import StatData
from gridform.functions.text import cell_text
from gridform.session import work_dir
from gridform.sources.text_sink import fixed_width_lines, render_cells, write_grouped_text, write_text

log = logging.getLogger(__name__)

DEFAULT_LEAGUE = 1
"""The flagship league: a 32-team professional league."""
DEFAULT_SEASON = 2025
"""The season in progress."""


@dataclass(frozen=True)
class Leaderboard:
    """A weekly leaderboard: the week it shows and its rows, in display order."""

    week: int
    rows: DataFrame
    order: tuple[Column, ...]


def displayed_points(columns: list[str], scoring: str, as_coded: bool) -> str:
    """The points column a leaderboard shows.  The legacy mode always shows PPR
    points when the table has them, whatever it sorted on."""
    if as_coded:
        return resolve_scoring(columns, "ppr")
    return resolve_scoring(columns, scoring)


def weekly_leaderboard(
    lines: DataFrame,
    league_id: int,
    season: int,
    position: str = "WR",
    week: int | None = None,
    n: int = 10,
    scoring: str = "ppr",
    as_coded: bool = False,
) -> Leaderboard:
    """Top ``n`` lines of one position in one week of a league season.

    ``week`` defaults to the position's latest week (reported in the log).  An
    empty position or week raises ``ValueError`` listing the values present.
    Lines sort by the scoring's points descending (nulls last; first in the
    legacy ``as_coded`` mode), ties by ``player_id``.
    """
    n = check_n(n)
    scoped = lines.where((F.col("league_id") == int(league_id)) & (F.col("season") == int(season)))
    at_position = filter_position(scoped, position)
    latest = at_position.agg(F.max("week").alias("w")).first()["w"]
    if latest is None:
        present = [r["position"] for r in available_values(scoped, "position", []).collect()]
        raise ValueError(
            f"No rows for position {position.upper()!r} in league {league_id} season {season}. "
            f"Positions present: {present}"
        )
    if week is None:
        week = int(latest)
        log.warning("No week asked for: ranking week %s, the last with data.", week)
    elif at_position.where(F.col("week") == int(week)).limit(1).count() == 0:
        present = [r["week"] for r in available_values(at_position, "week", []).collect()]
        raise ValueError(
            f"No rows for week {week} at position {position.upper()!r} in league {league_id} "
            f"season {season}. Weeks present: {present}"
        )
    sort_column = resolve_scoring(lines.columns, scoring)
    shown_column = displayed_points(lines.columns, scoring, as_coded)
    in_week = at_position.where(F.col("week") == int(week)).withColumn("_sort", points(sort_column))
    order = tuple(points_order("_sort", nulls_first=as_coded))
    ranked = top_n(in_week, order, n)
    metrics = [F.col(src).alias(name) for name, src in metrics_for(position)]
    rows = ranked.select(*base_columns(points(shown_column)), *metrics, "_sort", "player_id")
    return Leaderboard(int(week), rows, order)


def leaderboard_rows(board: Leaderboard) -> DataFrame:
    """The display columns of a leaderboard, in rank order."""
    return board.rows.orderBy(*board.order).drop("_sort", "player_id")


def leaderboard_text(board: Leaderboard) -> DataFrame:
    """The leaderboard rendered as fixed-width ``(line_no, line)`` rows."""
    shown = [c for c in board.rows.columns if c not in ("_sort", "player_id")]
    return fixed_width_lines(board.rows, order_by=board.order, columns=shown)


def position_stat_lines(lines: DataFrame, scoring: str = "ppr") -> DataFrame:
    """Every slice line as a display row: base columns plus the metrics of its
    position (other metrics null)."""
    shown = resolve_scoring(lines.columns, scoring)
    return lines.select(
        *SLICE, "player_id", *base_columns(points(shown)), *position_metric_columns(F.col("position"))
    )


def weekly_leaderboards(lines: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` lines of every slice and week by ``fp`` (nulls last, ties by
    player_id), ranked 1..n, with every metric as stored."""
    ranked = top_n_within(lines, [*SLICE, "week"], points_order("fp"), n)
    return ranked.select(
        *SLICE, "week", "rank", "player_id",
        F.col("player_name").alias("player"), "team",
        F.col("opponent_team").alias("opponent"),
        F.col("fp").alias("fantasy_points"),
        *[F.col(src).alias(name) for name, src in ALL_METRICS],
    )


def leaderboard_export_lines(lines: DataFrame, n: int = 10) -> DataFrame:
    """Every slice-week leaderboard rendered as its own fixed-width table with
    the metrics of its position: ``(slice, week, line_no, line)`` rows, in one
    pass over all positions."""
    ranked = top_n_within(lines, [*SLICE, "week"], points_order("fp"), n)
    shown = ranked.select(*SLICE, "week", "rank", *base_columns(F.col("fp")),
                          *[F.col(src).alias(name) for name, src in ALL_METRICS])
    types = {f.name: f.dataType for f in shown.schema.fields}
    base = ["player", "team", "opponent", "week", "fantasy_points"]

    def layout(position: str) -> list[str]:
        return [*base, *[m for m, _ in metrics_for(position)]]

    def by_position(make) -> Column:
        choice = None
        for pos in POSITIONS:
            value = make(layout(pos))
            choice = F.when(F.col("position") == pos, value) if choice is None else choice.when(
                F.col("position") == pos, value)
        return choice

    cells = by_position(lambda cols: F.array(*[cell_text(c, types[c]) for c in cols]))
    headers = by_position(lambda cols: F.array(*[F.lit(c) for c in cols]))
    slots = max(len(layout(p)) for p in POSITIONS)
    keys = [*SLICE, "week"]
    return render_cells(shown, cells, headers, slots, order_by=["rank"], group_by=keys)


def season_totals(lines: DataFrame) -> DataFrame:
    """Points and games of every player over a slice's season."""
    return lines.groupBy(*SLICE, "player_id").agg(
        F.coalesce(F.sum("fp"), F.lit(0.0)).alias("total_fp"),
        F.count(F.lit(1)).alias("games"),
        F.max_by("player_name", "week").alias("player_name"),
    )


def season_points_leaders(lines: DataFrame, n: int = 10) -> DataFrame:
    """Per slice, the ``n`` players with the most points over the season."""
    ranked = top_n_within(season_totals(lines), SLICE, total_order("total_fp"), n)
    return ranked.select(*SLICE, "rank", "player_id", "player_name", "games", "total_fp")


def scoring_rank_comparison(lines: DataFrame) -> DataFrame:
    """Each line's rank in its slice-week under PPR and under standard scoring.
    Rows are numbered by range, so the largest league's weeks span several tasks."""
    ppr = resolve_scoring(lines.columns, "ppr")
    std = resolve_scoring(lines.columns, "standard")
    by = [*SLICE, "week"]
    scored = lines.select(*by, "player_id", points(ppr).alias("_ppr"), points(std).alias("_std"))
    ranked = number_rows(number_rows(scored, points_order("_ppr"), "ppr_rank", by),
                         points_order("_std"), "standard_rank", by)
    return ranked.select(
        *by, "player_id", "ppr_rank", "standard_rank",
        (F.col("standard_rank") - F.col("ppr_rank")).cast("int").alias("rank_change"),
    )


# --- jobs over a data folder -------------------------------------------------


def weekly_leaderboard_job(spark: SparkSession, base_dir: str, league_id: int = DEFAULT_LEAGUE,
                           season: int = DEFAULT_SEASON, position: str = "WR", week: int | None = None,
                           n: int = 10, scoring: str = "ppr") -> DataFrame:
    """Top players of one position in one week of a league season, with their stat line."""
    board = weekly_leaderboard(StatData(spark, base_dir).lines(), league_id, season, position,
                               week, n, scoring)
    return leaderboard_rows(board)


def weekly_leaderboard_as_coded_job(spark: SparkSession, base_dir: str, league_id: int = DEFAULT_LEAGUE,
                                    season: int = DEFAULT_SEASON, position: str = "WR",
                                    week: int | None = None, n: int = 10,
                                    scoring: str = "ppr") -> DataFrame:
    """The legacy leaderboard: sorted on the chosen scoring, null points first,
    always showing PPR points."""
    board = weekly_leaderboard(StatData(spark, base_dir).lines(), league_id, season, position,
                               week, n, scoring, as_coded=True)
    return leaderboard_rows(board)


def weekly_leaderboards_job(spark: SparkSession, base_dir: str, n: int = 10,
                            scoring: str = "ppr") -> DataFrame:
    """Top-n leaderboards of every league, season, position and week."""
    return weekly_leaderboards(StatData(spark, base_dir).slice_lines(scoring), n)


def position_stat_line_job(spark: SparkSession, base_dir: str, scoring: str = "ppr") -> DataFrame:
    """Every slice line as a display row with its position's metrics."""
    return position_stat_lines(StatData(spark, base_dir).slice_lines(scoring), scoring)


def fixed_width_export_job(spark: SparkSession, base_dir: str, output: str | None = None,
                           league_id: int = DEFAULT_LEAGUE, season: int = DEFAULT_SEASON) -> DataFrame:
    """The default weekly leaderboard as aligned text lines, written as one text
    file to ``output`` (the work folder by default)."""
    board = weekly_leaderboard(StatData(spark, base_dir).lines(), league_id, season)
    return _written(spark, leaderboard_text(board), output, "top_players_week.txt")


def leaderboard_text_export_job(spark: SparkSession, base_dir: str, output: str | None = None,
                                league_id: int = DEFAULT_LEAGUE, season: int = DEFAULT_SEASON,
                                position: str = "WR", week: int | None = None, n: int = 10,
                                scoring: str = "ppr") -> DataFrame:
    """Choose the week, rank the players and save the table as a text file at
    ``output`` (the work folder by default).

    Errors (empty position or week) are raised before anything is written.
    """
    board = weekly_leaderboard(StatData(spark, base_dir).lines(), league_id, season, position,
                               week, n, scoring)
    return _written(spark, leaderboard_text(board), output, "top_players_week.txt")


def leaderboard_exports_all_slices_job(spark: SparkSession, base_dir: str, output: str | None = None,
                                       n: int = 10, scoring: str = "ppr") -> DataFrame:
    """Every slice-week leaderboard as text; one file per slice and week under
    ``output`` (the work folder by default)."""
    text = leaderboard_export_lines(StatData(spark, base_dir).slice_lines(scoring), n)
    text = text.checkpoint()
    folder = write_grouped_text(text, output or f"{work_dir(spark)}/leaderboards", [*SLICE, "week"])
    log.info("Wrote leaderboard exports to %s", folder)
    return text


def _written(spark: SparkSession, text: DataFrame, output: str | None, name: str) -> DataFrame:
    """Write ``(line_no, line)`` rows as one text file and return them; the
    lines are checkpointed first so the file and the result are one computation."""
    text = text.checkpoint()
    log.info("Wrote %s", write_text(text, output or f"{work_dir(spark)}/{name}"))
    return text


def season_points_leaders_job(spark: SparkSession, base_dir: str, n: int = 10,
                              scoring: str = "ppr") -> DataFrame:
    """Season-long points leaders of every slice."""
    return season_points_leaders(StatData(spark, base_dir).slice_lines(scoring), n)


def scoring_rank_comparison_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly rank of every line under PPR and standard scoring."""
    return scoring_rank_comparison(StatData(spark, base_dir).slice_lines("ppr"))


def leaderboard_history_job(spark: SparkSession, base_dir: str, n: int = 10, scoring: str = "ppr") -> DataFrame:
    """Every past state of every weekly leaderboard, as the feed had it."""
    return leaderboard_history(StatData(spark, base_dir).tables.feed, n, scoring)


def draft_value_board_job(spark: SparkSession, base_dir: str, managers: int = 12, scoring: str = "ppr") -> DataFrame:
    """Every league season's players by their points above a replacement player."""
    work_dir(spark)
    totals = season_totals(StatData(spark, base_dir).slice_lines(scoring)).checkpoint()
    return draft_value_board(totals, managers)
