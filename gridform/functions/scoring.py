"""Scoring systems: which precomputed points column a scoring label uses.

Points are never recomputed from the box score; a label picks a column, with
fallbacks when a table lacks the label's own column.
"""

from __future__ import annotations

import logging
import warnings
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# The points columns that can serve each scoring label, the label's own first.
POINTS_COLUMNS = {
    "ppr": ("fantasy_points_ppr", "fantasy_points"),
    "half": ("fantasy_points_half_ppr", "fantasy_points_hppr", "fantasy_points"),
    "half_ppr": ("fantasy_points_half_ppr", "fantasy_points_hppr", "fantasy_points"),
    "0.5ppr": ("fantasy_points_half_ppr", "fantasy_points_hppr", "fantasy_points"),
    "standard": ("fantasy_points", "fantasy_points_std", "fantasy_points_ppr"),
    "std": ("fantasy_points", "fantasy_points_std", "fantasy_points_ppr"),
    "non_ppr": ("fantasy_points", "fantasy_points_std", "fantasy_points_ppr"),
}
UNKNOWN_LABEL = ("fantasy_points", "fantasy_points_ppr")
# Two names each for the half-point and the standard points.
SAME_POINTS = {"fantasy_points_hppr": "fantasy_points_half_ppr", "fantasy_points_std": "fantasy_points"}


class LabelColumns:
    """What every scoring label resolves to in a table with the given columns."""

    def __init__(self, available: Iterable[str]):
        self.present = set(available)
        first = lambda columns: next((c for c in columns if c in self.present), None)
        self.known = {label: first(columns) for label, columns in POINTS_COLUMNS.items()}
        self.other = first(UNKNOWN_LABEL)

    def serves(self, label: str) -> bool:
        """Whether the table has any column for the label."""
        return self.known.get(label, self.other) is not None

    def column(self, label: str) -> str:
        """The label's column; a table that has none for it is an error."""
        column = self.known.get(label, self.other)
        if column is None:
            tried = POINTS_COLUMNS.get(label, UNKNOWN_LABEL)
            raise ValueError(f"No points column for scoring {label!r}: tried {list(tried)} among {sorted(self.present)}")
        return column

    def is_fallback(self, label: str) -> bool:
        """Whether the label is unknown or takes another scoring system's points."""
        column = self.known.get(label)
        return column is None or SAME_POINTS.get(column, column) != POINTS_COLUMNS[label][0]


def resolve_scoring(available: Iterable[str], scoring: str = "ppr") -> str:
    """The points column of a label, which is lower-cased but not trimmed; a
    fallback is also a warning."""
    columns, label = LabelColumns(available), scoring.lower()
    chosen = columns.column(label)
    if columns.is_fallback(label):
        message = f"Scoring {scoring!r} has no points column of its own here; {chosen} stands in"
        warnings.warn(message, stacklevel=2)
        log.warning(message)
    return chosen


def points(column: str) -> Column:
    """A points column as double, with not-a-number turned into null so that
    sorts and means treat it as missing."""
    c = F.col(column).cast("double")
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def select_scoring(lines: DataFrame, scoring: str = "ppr") -> DataFrame:
    """Add ``fp``, the chosen scoring's points, and ``points_column``, its source."""
    column = resolve_scoring(lines.columns, scoring)
    return lines.withColumn("fp", points(column)).withColumn("points_column", F.lit(column))


def label_resolution(label: Column, available: Iterable[str]) -> tuple[Column, Column, Column]:
    """Per-row resolution of a free-text scoring label column.

    Returns ``(label, points_column, fallback)`` expressions: the lower-cased
    label (null counts as 'ppr'), the column it resolves to among ``available``,
    and whether it fell back from its own column or is unknown.
    """
    columns = LabelColumns(available)
    lowered = F.coalesce(F.lower(label), F.lit("ppr"))
    column, fallback = F.lit(columns.other), F.lit(True)
    for known, source in columns.known.items():
        column = F.when(lowered == known, F.lit(source)).otherwise(column)
        fallback = F.when(lowered == known, F.lit(columns.is_fallback(known))).otherwise(fallback)
    return lowered, column, fallback
