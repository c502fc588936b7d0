"""A curated Parquet table kept as numbered, immutable snapshots.

Each write adds a snapshot folder ``snapshot=<n>-<id>``, partitioned by season;
Spark's ``_SUCCESS`` marker commits it, and readers take the highest-numbered
committed snapshot.  An upsert writes only the seasons that its batch touches.
The others stay in the folders of earlier snapshots, which a list beside the new
one, ``carried=<n>-<id>``, names; it is written first, so the marker commits both.

A write interrupted by a lost executor or driver leaves an uncommitted folder that
readers ignore, so a re-run resumes from the last committed state.  Upserts here
are idempotent (newest version wins per key), so replaying a batch after a failure
cannot double count.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT = re.compile(r"^snapshot=(\d+)-[0-9a-f]+$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_snapshots(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """``(number, folder)`` of every committed snapshot under ``path``, ascending."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        match = SNAPSHOT.match(name)
        if match and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append((int(match.group(1)), status.getPath().toString()))
    return sorted(found)


def next_snapshot(spark: SparkSession, path: str) -> str:
    """The folder that the next snapshot under ``path`` goes to.  Written with
    Spark, it supersedes the earlier ones, which stay where they are."""
    snaps = committed_snapshots(spark, path)
    number = snaps[-1][0] + 1 if snaps else 1
    return f"{path.rstrip('/')}/snapshot={number:06d}-{uuid.uuid4().hex[:8]}"


def file_uri(spark: SparkSession, path: str) -> str:
    """``path`` in full, as file systems outside Spark take it."""
    fs, hpath = _fs(spark, path)
    uri = fs.makeQualified(hpath).toString()
    return uri.replace("file:/", "file:///", 1) if re.match("file:/[^/]", uri) else uri


def commit_snapshot(spark: SparkSession, folder: str) -> None:
    """Mark a snapshot folder as complete whose files were not written by Spark."""
    fs, hpath = _fs(spark, f"{folder}/_SUCCESS")
    fs.create(hpath).close()


class CuratedTable:
    """A keyed table under ``path`` that accepts idempotent upserts.

    ``partition_by`` names a column of the key with few values, or is ``None`` for
    a table that is always written whole.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = "season"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by

    def latest(self) -> tuple[int, str] | None:
        snaps = committed_snapshots(self.spark, self.path)
        return snaps[-1] if snaps else None

    def _files(self, folder: str) -> list[str]:
        """Names of the partitions or data files in a snapshot folder."""
        fs, root = _fs(self.spark, folder)
        names = [status.getPath().getName() for status in fs.listStatus(root)]
        return [name for name in names if not name.startswith(("_", "."))]

    def partitions(self) -> list[str]:
        """The partition folders of the last committed snapshot, relative to the
        table's path; upserts leave some in earlier snapshots."""
        latest = self.latest()
        if latest is None:
            return []
        snapshot = latest[1].rsplit("/", 1)[1]
        folders = [f"{snapshot}/{name}" for name in self._files(latest[1]) if name.startswith(f"{self.partition_by}=")]
        fs, carried = _fs(self.spark, self._carried(snapshot))
        if fs.exists(carried):
            folders += [row.value for row in self.spark.read.text(carried.toString()).collect()]
        return sorted(folders, key=lambda folder: folder.rsplit("/", 1)[1])

    def _carried(self, snapshot: str) -> str:
        """Where the partitions that a snapshot takes over from earlier ones are listed."""
        return f"{self.path}/{snapshot.replace('snapshot=', 'carried=', 1)}"

    def read(self) -> DataFrame | None:
        """The last committed snapshot, or ``None`` if there is none with rows."""
        if folders := [f"{self.path}/{folder}" for folder in self.partitions()]:
            return self.spark.read.option("basePath", self.path).parquet(*folders).drop("snapshot")
        latest = self.latest()
        return self.spark.read.parquet(latest[1]) if latest and self._files(latest[1]) else None

    def values(self, df: DataFrame) -> list:
        """The partitions that ``df`` has rows of."""
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def write(self, df: DataFrame, only: list | None = None) -> str:
        """Commit ``df`` as the next snapshot and return its folder.  With ``only``,
        it replaces these partitions, must hold no others, and the rest stay."""
        folder = next_snapshot(self.spark, self.path)
        writer = df.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        if only is not None:
            replaced = {f"{self.partition_by}={value}" for value in only}
            kept = [name for name in self.partitions() if name.rsplit("/", 1)[1] not in replaced]
            if kept:
                names = self.spark.range(1).select(F.explode(F.array(*map(F.lit, kept))).alias("value"))
                names.write.text(self._carried(folder.rsplit("/", 1)[1]))
        writer.parquet(folder)
        return folder

    def upsert(self, batch: DataFrame, reduce: Callable[[DataFrame], DataFrame]) -> None:
        """Combine ``batch`` with the rows of its partitions through ``reduce`` (which
        must keep one row per key, newest version winning) and commit the result.
        Other partitions are neither read nor written."""
        touched = self.values(batch)
        current = self.read()
        if current is None:
            self.write(reduce(batch))
        elif touched:
            current = current.where(F.col(self.partition_by).isin(touched))
            self.write(reduce(current.unionByName(batch.select(*current.columns))), touched)
