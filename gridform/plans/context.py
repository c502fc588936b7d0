"""Shared inputs of the jobs: the curated stat lines of one data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.operators.filters import slice_lines
from gridform.operators.versions import stat_lines
from gridform.session import work_dir
from gridform.sources.tables import Tables, read_scored_stats

FEATURE_LINE_COLUMNS = (
    "league_id", "season", "position", "player_id", "week", "player_name", "recent_team",
    "opponent_team", "fp",
)
"""Columns of a stat line that the feature and model jobs use."""


@dataclass(frozen=True)
class StatData:
    """Lazily built inputs of every job over the tables under ``base_dir``."""

    spark: SparkSession
    base_dir: str

    @property
    def tables(self) -> Tables:
        return Tables(self.spark, self.base_dir)

    def lines(self) -> DataFrame:
        """One row per player-week: the current feed version, else the archived row."""
        return stat_lines(*read_scored_stats(self.spark, self.base_dir))

    def slice_lines(self, scoring: str = "ppr") -> DataFrame:
        """Lines of the modelled positions with ``fp`` for ``scoring``."""
        return slice_lines(self.lines(), scoring)

    def season_lines(self, scoring: str = "ppr", league_id: int | None = None,
                     season: int | None = None) -> DataFrame:
        """The slice lines, of one league or season if given, with only the columns
        the feature pipeline reads."""
        lines = self.slice_lines(scoring).select(*FEATURE_LINE_COLUMNS)
        if league_id is not None:
            lines = lines.where(F.col("league_id") == league_id)
        if season is not None:
            lines = lines.where(F.col("season") == season)
        return lines

    def feature_lines(self, scoring: str = "ppr", league_id: int | None = None,
                      season: int | None = None) -> DataFrame:
        """:meth:`season_lines`, checkpointed: jobs that branch (player form,
        defense form, cutoffs, next games) then read the curated lines once instead
        of re-deriving them per branch, and the lineage is cut."""
        work_dir(self.spark)
        return self.season_lines(scoring, league_id, season).checkpoint()

    def schedule(self) -> DataFrame:
        return self.tables.schedule
