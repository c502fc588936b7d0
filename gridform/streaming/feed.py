"""The stat feed as a stream: current versions kept up to date, and the weekly
views derived from them refreshed for the slices each micro-batch touches.

The stream is a stateful Structured Streaming aggregation keyed by player-week:
per key the newest version (``max_by`` on ``updated_at``) and the set of
versions seen.  It has no watermark on purpose: the feed restates lines and
delivers some for the first time weeks late, and every such row must still be
applied, so the state keeps one entry per player-week (the size of the curated
table itself).  It lies in RocksDB, on the executors' disks, since their heaps
could not hold it.

Each micro-batch (``foreachBatch``) receives the keys whose aggregate changed
and replaces those keys in a :class:`gridform.sources.curated.CuratedTable`, where
only the seasons of the batch are written again, in the table as in the views;
then every registered view is recomputed for the slices the batch touched
(including a slice a restated line left) and replaced there.  The touched slices
are stored before the table changes, so a batch replayed after a stop between
table and views refreshes the same slices.  Offsets, state and touched slices
live in the checkpoint folder, so a stopped stream resumes without loss or
double counting.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform import LINE_KEY, SLICE
from gridform.sources.curated import CuratedTable, _fs
from gridform.sources.schema import FEED_COLUMNS, STAT_COLUMNS, struct_of

log = logging.getLogger(__name__)

FEED_SCHEMA = struct_of(tuple(s for s in STAT_COLUMNS if s.name != "team"))
"""Declared schema of the stat feed files (stream sources need one up front)."""

PAYLOAD = [c for c in FEED_COLUMNS if c not in LINE_KEY]

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
"""Settings of a new stream's state, unless the session has its own; a resumed
stream keeps the kind of store that it began with."""


def stream_path(spark: SparkSession, path: str) -> str:
    """The path a file stream watches.  A folder is watched as is; a single file
    is watched through a one-file glob, because the file source lists folders."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stat feed files under ``path`` as a stream, oldest files first."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def current_line_state(feed: DataFrame) -> DataFrame:
    """Streaming aggregate per player-week: newest version and versions seen."""
    return feed.groupBy(*LINE_KEY).agg(
        F.max_by(F.struct(*PAYLOAD), F.col("updated_at")).alias("_row"),
        F.collect_set("updated_at").alias("_seen"),
    )


def state_rows(state: DataFrame) -> DataFrame:
    """Aggregate rows in the feed layout plus ``versions``."""
    return state.select(
        *[F.col(c) if c in LINE_KEY else F.col(f"_row.{c}").alias(c) for c in FEED_COLUMNS],
        F.size("_seen").cast("long").alias("versions"),
    )


View = Callable[[DataFrame], DataFrame]
"""A per-slice view: from feed-layout lines (with ``versions``) to rows keyed
by the slice columns."""


@dataclass
class FeedCuration:
    """A running curation of the feed into ``table_path`` with derived views,
    each stored as its own curated table under ``views_path/<name>``."""

    spark: SparkSession
    table_path: str
    checkpoint: str
    views_path: str | None = None
    views: dict[str, View] = field(default_factory=dict)

    @property
    def table(self) -> CuratedTable:
        return CuratedTable(self.spark, self.table_path)

    def view_table(self, name: str) -> CuratedTable:
        return CuratedTable(self.spark, f"{self.views_path}/{name}")

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        """Apply one micro-batch of changed keys (idempotent)."""
        changed = state_rows(batch).cache()
        try:
            table = self.table
            previous = table.read()
            seasons = table.values(changed)
            if previous is not None:
                previous = previous.where(F.col("season").isin(seasons))
            touched = self._touched(previous, changed, epoch_id)
            if previous is not None:
                kept = previous.join(changed.select(*LINE_KEY), list(LINE_KEY), "left_anti")
                current = kept.select(*changed.columns).unionByName(changed)
            else:
                current = changed
            if not seasons:
                return
            table.write(current, seasons)
            lines = table.read().where(F.col("season").isin(seasons))
            for name, view in self.views.items():
                self._refresh(name, view, lines, touched, seasons)
            log.info("Applied feed batch %s", epoch_id)
        finally:
            changed.unpersist()

    def _touched(self, previous: DataFrame | None, changed: DataFrame, epoch_id: int) -> DataFrame:
        """The slices that a batch's lines enter or leave.  A replayed batch finds
        them stored: the table may already hold its lines by then."""
        stored = CuratedTable(self.spark, f"{self.checkpoint}/touched-slices/{epoch_id}", partition_by=None)
        if stored.latest() is None:
            touched = changed.select(*SLICE)
            if previous is not None:
                left = previous.join(changed.select(*LINE_KEY), list(LINE_KEY), "left_semi")
                touched = touched.unionByName(left.select(*SLICE))
            stored.write(touched.distinct())
        return stored.read()

    def _refresh(self, name: str, view: View, lines: DataFrame, touched: DataFrame, seasons: list) -> None:
        target = self.view_table(name)
        fresh = view(lines.join(touched, list(SLICE), "left_semi"))
        old = target.read()
        if old is not None:
            old = old.where(F.col("season").isin(seasons))
            kept = old.join(touched, list(SLICE), "left_anti").select(*fresh.columns)
            fresh = kept.unionByName(fresh)
        target.write(fresh, seasons)

    def run(self, feed: DataFrame, available_now: bool = True, processing_time: str | None = None):
        """Start the stream; with ``available_now`` it processes what has arrived
        and stops, otherwise it runs every ``processing_time``."""
        writer = (
            current_line_state(feed).writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.process)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "1 minute")
        unset = [name for name in STATE_STORE if self.spark.conf.get(name, None) is None]
        for name in unset:
            self.spark.conf.set(name, STATE_STORE[name])
        try:
            query = writer.start()  # takes a copy of the session's settings
        finally:
            for name in unset:
                self.spark.conf.unset(name)
        if available_now:
            query.awaitTermination()
        return query

    def lines(self) -> DataFrame:
        """The curated current lines (feed layout plus ``versions``); none before
        the first batch."""
        current = self.table.read()
        if current is None:
            current = self.spark.createDataFrame([], FEED_SCHEMA).withColumn("versions", F.lit(0).cast("long"))
        return current.select(*FEED_COLUMNS, "versions")

    def view(self, name: str) -> DataFrame | None:
        return self.view_table(name).read()
