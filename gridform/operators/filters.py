"""Row filters and narrow projections over curated stat lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform import POSITIONS, SLICE
from gridform.functions.scoring import select_scoring
from gridform.operators.aggregates import latest_week


def slice_lines(lines: DataFrame, scoring: str = "ppr") -> DataFrame:
    """Stat lines of the modelled positions with their ``fp`` for ``scoring``.

    Positions compare exactly as stored, so 'wr' or ' WR' lines belong to no slice.
    """
    return select_scoring(lines.where(F.col("position").isin(*POSITIONS)), scoring)


def filter_position(lines: DataFrame, position: str) -> DataFrame:
    """Lines of one position; the argument is upper-cased, stored values are not."""
    return lines.where(F.col("position") == position.upper())


def filter_week(lines: DataFrame, week: int | None = None, cutoffs: DataFrame | None = None) -> DataFrame:
    """Lines of one week: ``week`` if given, else each slice's own latest week.

    ``cutoffs`` is :func:`gridform.operators.aggregates.latest_week` of the same
    lines; it is derived when not passed.
    """
    if week is not None:
        return lines.where(F.col("week") == int(week))
    if cutoffs is None:
        cutoffs = latest_week(lines)
    latest = cutoffs.select(*SLICE, F.col("max_week").alias("week"))
    return lines.join(latest, [*SLICE, "week"], "left_semi")


def with_cutoff(lines: DataFrame, through_week: int | None = None) -> DataFrame:
    """Add ``cutoff``: ``through_week`` if given, else the slice's latest week."""
    if through_week is not None:
        return lines.withColumn("cutoff", F.lit(int(through_week)))
    cut = latest_week(lines).select(*SLICE, F.col("max_week").alias("cutoff"))
    return lines.join(cut, list(SLICE), "inner")


def history_through(lines: DataFrame, through_week: int | None = None) -> DataFrame:
    """Lines up to and including each slice's cutoff week."""
    return with_cutoff(lines, through_week).where(F.col("week") <= F.col("cutoff")).drop("cutoff")


def target_labels(lines: DataFrame) -> DataFrame:
    """The label side of training rows: actual points and opponent from week 2 on."""
    return lines.where(F.col("week") >= 2).select(
        *SLICE, "player_id", "week",
        F.col("fp").alias("target_fp"),
        F.col("opponent_team").alias("def_team"),
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null (or not-a-number) in any of ``columns``."""
    return df.dropna(subset=list(columns))
