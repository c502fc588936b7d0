"""Point-in-time form features built with window functions.

Player windows are partitioned by slice and player, so a window partition holds
one player's games of one season whatever the data volume.  Defense windows run
over the points-allowed table (one row per slice, defense and week), which is
already aggregated.  Every window counts rows (games), never weeks: a week
without a game is skipped, not filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform import SLICE
from gridform.operators.aggregates import latest_week
from gridform.operators.filters import with_cutoff

DEFENSE_FEATURES = ("def_fp_prev1", "def_fp_roll3", "def_fp_roll5")
PLAYER_FEATURES = ("fp_prev1", "fp_roll3", "fp_roll5", "fp_season_avg")


def _full_mean(x: Column, frame: Window, n: int) -> Column:
    """Mean over a frame of ``n`` rows, null unless the frame holds ``n`` values."""
    return F.when(F.count(x).over(frame) == n, F.avg(x).over(frame))


def defense_form(allowed: DataFrame, as_coded: bool = False) -> DataFrame:
    """Per slice, defense and week: points allowed in the previous game and the
    means of the previous 3 and 5 games, each usable before that week's games.

    ``as_coded=True`` reproduces the legacy computation, whose previous-row
    windows run down the whole slice ordered by defense then week, so a
    defense's first games draw on the previous defense's last ones.
    """
    if as_coded:
        w = Window.partitionBy(*SLICE).orderBy("def_team", "week")
    else:
        w = Window.partitionBy(*SLICE, "def_team").orderBy("week")
    x = F.col("def_fp_allowed")
    return allowed.select(
        *SLICE, "def_team", "week", "def_fp_allowed",
        F.lag(x, 1).over(w).alias("def_fp_prev1"),
        _full_mean(x, w.rowsBetween(-3, -1), 3).alias("def_fp_roll3"),
        _full_mean(x, w.rowsBetween(-5, -1), 5).alias("def_fp_roll5"),
    )


def _attach_cutoff(df: DataFrame, lines: DataFrame, through_week: int | None) -> DataFrame:
    if through_week is not None:
        return df.withColumn("cutoff", F.lit(int(through_week)))
    cut = latest_week(lines).select(*SLICE, F.col("max_week").alias("cutoff"))
    return df.join(cut, list(SLICE), "inner")


def latest_defense_form(
    allowed: DataFrame, lines: DataFrame, through_week: int | None = None, as_coded: bool = False
) -> DataFrame:
    """One row per slice and defense as of the cutoff, stamped ``week`` = cutoff + 1.

    The cutoff is ``through_week`` or the slice's latest week among ``lines``.
    By default the features include the defense's last game before the cutoff
    (``def_fp_prev1`` equals ``def_fp_allowed`` of that game).  ``as_coded=True``
    instead relabels the defense's last :func:`defense_form` row (legacy mode),
    so the features stop one game early.
    """
    if as_coded:
        form = _attach_cutoff(defense_form(allowed, as_coded=True), lines, through_week)
        payload = ["def_fp_allowed", *DEFENSE_FEATURES]
        latest = (
            form.where(F.col("week") <= F.col("cutoff"))
            .groupBy(*SLICE, "def_team")
            .agg(
                F.max_by(F.struct(*payload), F.col("week")).alias("_row"),
                F.max("cutoff").alias("cutoff"),
            )
        )
        return latest.select(
            *SLICE, "def_team",
            (F.col("cutoff") + 1).cast("int").alias("week"),
            *[F.col(f"_row.{c}").alias(c) for c in payload],
        )
    rows = _attach_cutoff(allowed, lines, through_week).where(F.col("week") <= F.col("cutoff"))
    w = Window.partitionBy(*SLICE, "def_team").orderBy(F.desc("week"))
    ranked = rows.withColumn("_r", F.row_number().over(w))
    x = F.col("def_fp_allowed")

    def tail_mean(n: int) -> Column:
        in_tail = F.col("_r") <= n
        return F.when(F.count(F.when(in_tail, x)) == n, F.avg(F.when(in_tail, x)))

    last = F.max_by(x, F.col("week"))
    return ranked.groupBy(*SLICE, "def_team").agg(
        (F.max("cutoff") + 1).cast("int").alias("week"),
        last.alias("def_fp_allowed"),
        last.alias("def_fp_prev1"),
        tail_mean(3).alias("def_fp_roll3"),
        tail_mean(5).alias("def_fp_roll5"),
    )


def player_form_history(lines: DataFrame) -> DataFrame:
    """For every line with an earlier line of the same player in the slice, the
    form from strictly earlier games and that game's own points.

    Name and team come from the previous game.  Means skip null points, while a
    null game still takes its slot in the last-3 and last-5 frames; short
    histories are allowed.
    """
    w = Window.partitionBy(*SLICE, "player_id").orderBy("week")
    fp = F.col("fp")
    return (
        lines.select(
            *SLICE, "player_id", "week",
            F.lag("week", 1).over(w).alias("_prev_week"),
            F.lag("player_name", 1).over(w).alias("player_name"),
            F.lag("recent_team", 1).over(w).alias("team"),
            F.lag(fp, 1).over(w).alias("fp_prev1"),
            F.avg(fp).over(w.rowsBetween(-3, -1)).alias("fp_roll3"),
            F.avg(fp).over(w.rowsBetween(-5, -1)).alias("fp_roll5"),
            F.avg(fp).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("fp_season_avg"),
            fp.alias("target_fp"),
            F.col("opponent_team").alias("def_team"),
        )
        .where(F.col("_prev_week").isNotNull())
        .drop("_prev_week")
    )


def player_form_snapshot(lines: DataFrame, through_week: int | None = None) -> DataFrame:
    """Each player's form as of the cutoff, stamped ``week`` = cutoff + 1.

    Name and team are those of the latest line (as stored, even if null);
    ``fp_prev1`` is its points; the means cover the latest 3, 5 and all lines.
    """
    hist = with_cutoff(lines, through_week).where(F.col("week") <= F.col("cutoff"))
    w = Window.partitionBy(*SLICE, "player_id").orderBy(F.desc("week"))
    ranked = hist.withColumn("_r", F.row_number().over(w))
    fp = F.col("fp")
    latest = F.max_by(F.struct("player_name", "recent_team", "fp"), F.col("week"))
    return ranked.groupBy(*SLICE, "player_id").agg(
        latest.alias("_last"),
        (F.max("cutoff") + 1).cast("int").alias("week"),
        F.avg(F.when(F.col("_r") <= 3, fp)).alias("fp_roll3"),
        F.avg(F.when(F.col("_r") <= 5, fp)).alias("fp_roll5"),
        F.avg(fp).alias("fp_season_avg"),
    ).select(
        *SLICE, "player_id",
        F.col("_last.player_name").alias("player_name"),
        F.col("_last.recent_team").alias("team"),
        "week",
        F.col("_last.fp").alias("fp_prev1"),
        "fp_roll3", "fp_roll5", "fp_season_avg",
    )


def weekly_form_replay(lines: DataFrame) -> DataFrame:
    """Snapshots of every player as of every week of the slice (``as_of_week``).

    One pass: running windows give each line's form including that line; each
    line then stands for the weeks up to the player's next line (or the slice's
    last week).  Equal to :func:`player_form_snapshot` with ``through_week`` =
    ``as_of_week`` for every week, without re-scanning history per week.
    """
    w = Window.partitionBy(*SLICE, "player_id").orderBy("week")
    fp = F.col("fp")
    running = lines.select(
        *SLICE, "player_id", "week", "player_name",
        F.col("recent_team").alias("team"),
        fp.alias("fp_prev1"),
        F.avg(fp).over(w.rowsBetween(-2, 0)).alias("fp_roll3"),
        F.avg(fp).over(w.rowsBetween(-4, 0)).alias("fp_roll5"),
        F.avg(fp).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("fp_season_avg"),
        F.lead("week", 1).over(w).alias("_next_week"),
    )
    last = latest_week(lines).select(*SLICE, "max_week")
    spans = running.join(last, list(SLICE), "inner").withColumn(
        "_until", F.coalesce(F.col("_next_week") - 1, F.col("max_week"))
    )
    return spans.select(
        *SLICE,
        F.explode(F.sequence(F.col("week"), F.col("_until"))).alias("as_of_week"),
        "player_id", "player_name", "team",
        "fp_prev1", "fp_roll3", "fp_roll5", "fp_season_avg",
    ).withColumn("week", (F.col("as_of_week") + 1).cast("int")).select(
        *SLICE, "as_of_week", "player_id", "player_name", "team", "week",
        "fp_prev1", "fp_roll3", "fp_roll5", "fp_season_avg",
    )


def player_team_changes(lines: DataFrame) -> DataFrame:
    """Lines, other than a player's first in the slice, whose team differs from
    the previous line's (a null against a code is a change; two nulls are not)."""
    w = Window.partitionBy(*SLICE, "player_id").orderBy("week")
    prev = F.lag("team", 1).over(w)
    first = F.row_number().over(w) == 1
    return (
        lines.select(*SLICE, "player_id", "week", prev.alias("from_team"),
                     F.col("team").alias("to_team"), first.alias("_first"))
        .where(~F.col("_first") & ~F.col("from_team").eqNullSafe(F.col("to_team")))
        .drop("_first")
    )
