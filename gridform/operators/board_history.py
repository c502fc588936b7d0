"""Every state that the weekly leaderboards have had while the feed delivered
and corrected stat lines."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridform import LINE_KEY, POSITIONS, SLICE
from gridform.functions.scoring import select_scoring

BOARD = (*SLICE, "week")
PART_ROWS = 1_000_000
"""Versions of one board that a task follows by itself."""
PERIODS = "league_id long, season int, position string, week int, player_id string, fp double, from_at long, to_at long"


def version_periods(feed: DataFrame, scoring: str) -> DataFrame:
    """The versions of all lines with the time, in microseconds, from which and to
    which each was the newest delivered."""
    versions = select_scoring(feed, scoring).select(*LINE_KEY, "position", "updated_at", "fp").dropDuplicates([*LINE_KEY, "updated_at"])
    next_one = F.lead("updated_at").over(Window.partitionBy(*LINE_KEY).orderBy("updated_at"))
    return versions.withColumn("to_at", F.unix_micros(next_one)).where(F.col("position").isin(*POSITIONS)).select(
        *BOARD, "player_id", F.col("fp").cast("double").alias("fp"), F.unix_micros("updated_at").alias("from_at"), "to_at")


def _follow(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Follows boards through their changes, which come in order of board and time."""
    names = [field.split()[0] for field in PERIODS.split(", ")]
    types = [pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.string(), pa.float64(), pa.int64(), pa.int64()]

    def periods(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (*board, _), board_rows in groupby(rows, key=lambda row: row[:5]):
            valid: list[tuple] = []
            shown: dict[tuple, int] = {}
            for at, changes in groupby(board_rows, key=lambda row: row[5]):
                for *_, starts, player_id, fp in changes:
                    place = (fp is None, 0.0 if fp is None else -fp, player_id)
                    insort(valid, place) if starts else valid.pop(bisect_left(valid, place))
                top = valid[:n]
                for place in shown.keys() - set(top):
                    yield *board, place[2], None if place[0] else -place[1], shown.pop(place), at
                for place in top:
                    shown.setdefault(place, at)
            for place, since in shown.items():
                yield *board, place[2], None if place[0] else -place[1], since, None

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for row in periods(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))):
            found.append(row)
            if len(found) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    return follow


def _shown(periods: DataFrame, part: str | None, n: int) -> DataFrame:
    """The parts of ``periods`` in which a line is among the best ``n`` of its board, or
    of its ``part`` of the board."""
    part_column = (F.col(part) if part else F.lit(0)).cast("int").alias("part")
    starts = F.explode(F.when(F.col("to_at").isNull(), F.array(F.lit(True))).otherwise(F.array(F.lit(False), F.lit(True))))
    changes = periods.select(*BOARD, part_column, "from_at", "to_at", starts.alias("starts"), "player_id", "fp").select(
        *BOARD, "part", F.when(F.col("starts"), F.col("from_at")).otherwise(F.col("to_at")).alias("at"), "starts", "player_id", "fp")
    return changes.repartition(*BOARD, "part").sortWithinPartitions(*BOARD, "part", "at", "starts").mapInArrow(_follow(n), PERIODS)


def leaderboard_history(feed: DataFrame, n: int = 10, scoring: str = "ppr") -> DataFrame:
    """One row for each unbroken period that a player spent on a weekly board of the
    ``n`` best lines with the same points.

    The rows whose period includes a moment are exactly the board of that moment.
    ``to_at`` is null while the period lasts.  A line counts in the version newest
    at the time; lines without points come last and equal points go by ``player_id``.

    A board of very many players is first followed in parts of its players: who is
    on the board is also among the best of the part, so only those go on.
    """
    periods = version_periods(feed, scoring)
    sizes = periods.groupBy(*BOARD).agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts"))
    dealt = periods.join(sizes, [*BOARD]).withColumn("part", F.pmod(F.xxhash64("player_id"), F.col("parts")))
    return _shown(_shown(dealt, "part", n), None, n).select(
        *BOARD, "player_id", F.col("fp").alias("fantasy_points"),
        F.timestamp_micros("from_at").alias("from_at"), F.timestamp_micros("to_at").alias("to_at"))
