"""Season points under several scoring labels, from exports with different columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.functions.scoring import LabelColumns, points, resolve_scoring

LABELS = ("ppr", "half", "standard", "custom")


def season_totals_by_label(exports: Mapping[str, DataFrame], labels: Sequence[str] = LABELS) -> DataFrame:
    """Lines and total points per export, scoring label, league and season.

    Each label takes the first of its points columns that the export holds, with a
    warning where that is another scoring system's.  An export without any gives
    no rows for the label; if it is the only label asked for, that is an error
    naming the columns tried and those present.  One aggregate per export serves
    all labels.
    """
    totals = []
    for name, export in exports.items():
        known = LabelColumns(export.columns)
        served = [label for label in labels if len(labels) == 1 or known.serves(label)]
        columns = {label: resolve_scoring(export.columns, label) for label in served}
        if not columns:
            continue
        sums = export.groupBy("league_id", "season").agg(
            F.count(F.lit(1)).alias("lines"),
            *[F.coalesce(F.sum(points(c)), F.lit(0.0)).alias(c) for c in dict.fromkeys(columns.values())])
        by_label = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(c).alias("points_column"),
                                      F.col(c).alias("total_fp")) for label, c in columns.items()])
        totals.append(sums.select(F.lit(name).alias("export"), "league_id", "season", "lines", F.inline(by_label)))
    if not totals:
        raise ValueError(f"No export serves any of the scoring labels {list(labels)}")
    together = totals[0]
    for more in totals[1:]:
        together = together.union(more)
    return together.select("export", "label", "league_id", "season", "points_column", "lines", "total_fp")
