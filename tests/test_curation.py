"""Curation: current versions, idempotent upserts, backfill and validation."""

from __future__ import annotations

import os

import pytest
from fixtures import DAY, T0, feed_row
from pyspark.sql import functions as F

from gridform.operators import versions
from gridform.operators.versions import corrections_log, current_versions, stat_lines
from gridform.session import scratch_path
from gridform.sources.curated import CuratedTable
from gridform.streaming.feed import FEED_SCHEMA


def feed_frame(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in FEED_SCHEMA.fieldNames()) for r in rows], FEED_SCHEMA)


@pytest.fixture(scope="module")
def feed(spark):
    # Made-up deliveries: a restatement, an exact re-delivery and a late first delivery.
    return feed_frame(spark, [
        feed_row("a", 1, T0, 10.0), feed_row("a", 1, T0 + DAY, 12.0), feed_row("a", 1, T0 + DAY, 12.0),
        feed_row("b", 1, T0, None), feed_row("b", 1, T0 + 2 * DAY, 7.5),
        feed_row("c", 2, T0 + 30 * DAY, 3.0),
    ])


def test_current_versions_and_corrections(feed):
    rows = {r.player_id: r for r in current_versions(feed).collect()}
    assert (rows["a"].fantasy_points_ppr, rows["a"].versions) == (12.0, 2)
    assert (rows["b"].fantasy_points_ppr, rows["b"].versions) == (7.5, 2)
    log = {r.player_id: r for r in corrections_log(feed).collect()}
    assert set(log) == {"a", "b"}
    assert (log["a"].ppr_before, log["a"].ppr_after, log["a"].delta) == (10.0, 12.0, 2.0)
    assert (log["b"].ppr_before, log["b"].delta) == (None, None)


@pytest.mark.parametrize("reduce", [
    current_versions, lambda feed: stat_lines(feed, feed.limit(0).selectExpr("'archive' AS source", "recent_team AS team", "*"))])
def test_a_task_gets_no_more_lines_when_the_feed_grows(spark, monkeypatch, reduce):
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 50)
    # Made-up lines of as many players.
    feed = feed_frame(spark, [feed_row(f"p{i}", 1, T0, 1.0) for i in range(1000)]).checkpoint()
    shares = [r["count"] for r in reduce(feed).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 1000 and max(shares) < 100


def test_uncommitted_snapshot_is_ignored(spark, feed):
    path = scratch_path(spark, "crash-test")
    table = CuratedTable(spark, path)
    table.write(current_versions(feed, with_versions=False))
    os.makedirs(os.path.join(path.replace("file:", ""), "snapshot=000009-deadbeef"))
    assert table.latest()[0] == 1
