"""Scans of the input tables.

Tables are Parquet datasets named after the table under one base folder
(``<base>/player_week_stats.parquet`` and so on).  Every scan resolves aliases
once from the file schema and emits a single projection, so Spark prunes the
unread columns and pushes season, league and week filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.functions.scoring import POINTS_COLUMNS
from gridform.sources.conform import conformed_columns
from gridform.sources.schema import (
    DOUBLE,
    LEAGUE_COLUMNS,
    SCHEDULE_COLUMNS,
    STAT_COLUMNS,
    ColumnSpec,
)

FEED = "player_week_stats"
ARCHIVE = "archived_player_stats"
SCHEDULE = "game_schedule"
LEAGUES = "league_directory"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The raw Parquet table ``name`` under ``base_dir``, as stored."""
    return spark.read.parquet(table_path(base_dir, name))


def _feed_specs() -> tuple[ColumnSpec, ...]:
    return tuple(s for s in STAT_COLUMNS if s.name != "team")


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live stat feed under canonical names, one row per delivered version."""
    raw = read_table(spark, base_dir, FEED)
    return raw.select(*conformed_columns(raw, _feed_specs()))


OWN_POINTS = {"fantasy_points": "standard", "fantasy_points_ppr": "ppr", "fantasy_points_half_ppr": "half"}
"""The points columns of curated lines and the scoring label that each serves."""


def stat_specs(*tables: DataFrame) -> tuple[ColumnSpec, ...]:
    """The stat columns with those points columns that at least one of ``tables``
    has; in the others the next column that can serve the label stands in.  A
    label without its own column anywhere is left to the scoring's fallbacks."""
    present = {column for table in tables for column in table.columns}
    points = {}
    for name, label in OWN_POINTS.items():
        candidates = POINTS_COLUMNS[label]
        if any(c in present and (c == name or c not in OWN_POINTS) for c in candidates):
            points[name] = ColumnSpec(name, candidates, DOUBLE)
    specs = [points.pop(s.name, None) if s.name in OWN_POINTS else s for s in STAT_COLUMNS]
    return (*filter(None, specs), *points.values())


def read_scored_stats(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The feed and the archive with one common set of points columns."""
    feed, archive = read_table(spark, base_dir, FEED), read_table(spark, base_dir, ARCHIVE)
    specs = stat_specs(feed, archive)
    return (feed.select(*conformed_columns(feed, [s for s in specs if s.name != "team"])),
            archive.select(F.lit("archive").alias("source"), *conformed_columns(archive, specs)))


def conform_stats(raw: DataFrame, source: str) -> DataFrame:
    """A stat table of either layout under the full set of canonical columns,
    tagged with ``source``; ``team`` is the per-game team when the table has
    one, else ``recent_team``."""
    return raw.select(F.lit(source).alias("source"), *conformed_columns(raw, STAT_COLUMNS))


def read_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archived export under canonical names (tagged ``source='archive'``)."""
    return conform_stats(read_table(spark, base_dir, ARCHIVE), "archive")


def read_feed_conformed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live feed under the full canonical layout (tagged ``source='current'``)."""
    return conform_stats(read_table(spark, base_dir, FEED), "current")


def read_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games, played and unplayed, under canonical names."""
    raw = read_table(spark, base_dir, SCHEDULE)
    return raw.select(*conformed_columns(raw, SCHEDULE_COLUMNS))


def read_leagues(spark: SparkSession, base_dir: str) -> DataFrame:
    """The league directory under canonical names."""
    raw = read_table(spark, base_dir, LEAGUES)
    return raw.select(*conformed_columns(raw, LEAGUE_COLUMNS))


def _season_filter(df: DataFrame, seasons: Iterable[int] | None) -> DataFrame:
    if seasons is None:
        return df
    wanted = sorted({int(s) for s in seasons})
    return df.where(F.col("season").isin(wanted))


def scan_player_stats(spark: SparkSession, base_dir: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Both stat tables under canonical names for the chosen seasons.

    Every stored row is kept (repeats and superseded versions included); use
    :func:`gridform.operators.versions.stat_lines` for one row per player-week.
    """
    feed = read_feed_conformed(spark, base_dir)
    archive = read_archive(spark, base_dir)
    return _season_filter(feed, seasons).unionByName(_season_filter(archive, seasons))


def scan_schedule(spark: SparkSession, base_dir: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Games of the chosen seasons, repeats kept, including unplayed games."""
    return _season_filter(read_schedule(spark, base_dir), seasons)


@dataclass(frozen=True)
class Tables:
    """The four input tables of one data folder, read lazily."""

    spark: SparkSession
    base_dir: str

    @property
    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.base_dir)

    @property
    def archive(self) -> DataFrame:
        return read_archive(self.spark, self.base_dir)

    @property
    def schedule(self) -> DataFrame:
        return read_schedule(self.spark, self.base_dir)

    @property
    def leagues(self) -> DataFrame:
        return read_leagues(self.spark, self.base_dir)
