"""The feed stream: arrival order, restarts and late restatements."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from fixtures import DAY, T0, feed_row
from frames import assert_same_rows

from gridform.operators.aggregates import points_allowed
from gridform.operators.filters import slice_lines
from gridform.operators.versions import current_versions
from gridform.session import scratch_path
from gridform.sources.schema import FEED_COLUMNS
from gridform.streaming.feed import FEED_SCHEMA, STATE_STORE, FeedCuration, read_feed_stream
from gridform.streaming.jobs import as_stat_lines


def write_batch(spark, folder, name, rows):
    df = spark.createDataFrame([tuple(r.get(c) for c in FEED_SCHEMA.fieldNames()) for r in rows], FEED_SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def run(spark, landing, root):
    views = {"points_allowed": lambda lines: points_allowed(slice_lines(as_stat_lines(lines)))}
    curation = FeedCuration(spark, f"{root}/lines", f"{root}/_checkpoint", f"{root}/views", views)
    curation.run(read_feed_stream(spark, f"{landing}/*", max_files_per_trigger=1))
    return curation


def test_restart_late_rows_and_restatements(spark):
    landing = scratch_path(spark, "landing").replace("file:", "")
    root = scratch_path(spark, "stream")
    # Made-up deliveries arriving in three files.
    first = [feed_row("a", 1, T0, 10.0), feed_row("b", 1, T0, 5.0), feed_row("a", 1, T0, 10.0)]
    second = [feed_row("a", 1, T0 + DAY, 14.0), feed_row("c", 2, T0 + DAY, 3.0)]
    third = [feed_row("b", 1, T0 + 20 * DAY, 6.0, position="TE"), feed_row("d", 1, T0 + 21 * DAY, 2.0)]
    write_batch(spark, landing, "f1", first)
    run(spark, landing, root)
    write_batch(spark, landing, "f2", second)
    write_batch(spark, landing, "f3", third)
    resumed = run(spark, landing, root)
    # A restart with nothing new changes nothing.
    final = run(spark, landing, root)
    everything = spark.read.parquet(f"{landing}/*")
    expected = current_versions(everything.select(*FEED_COLUMNS)).toPandas()
    assert_same_rows(resumed.lines().toPandas(), expected)
    assert_same_rows(final.lines().toPandas(), expected)
    got = final.view("points_allowed").toPandas()
    want = points_allowed(slice_lines(as_stat_lines(current_versions(everything.select(*FEED_COLUMNS))))).toPandas()
    assert_same_rows(got[want.columns], want)
    # b moved from WR to TE in a late restatement: the WR slice no longer counts it.
    wr = got[(got.position == "WR") & (got.week == 1)]
    assert wr.def_fp_allowed.tolist() == [16.0]
    assert isinstance(got, pd.DataFrame)


def test_a_batch_replayed_after_a_stop_before_the_views(spark, monkeypatch):
    """The line's old slice is refreshed although the table already has its new one."""
    landing = scratch_path(spark, "landing").replace("file:", "")
    root = scratch_path(spark, "stream")
    # Made-up deliveries: player b is restated from WR to TE.
    write_batch(spark, landing, "f1", [feed_row("a", 1, T0, 10.0), feed_row("b", 1, T0, 5.0)])
    run(spark, landing, root)
    write_batch(spark, landing, "f2", [feed_row("b", 1, T0 + DAY, 5.0, position="TE")])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(FeedCuration, "_refresh", stop)
        with pytest.raises(Exception, match="stopped"):
            run(spark, landing, root)
    resumed = run(spark, landing, root)
    assert {r.player_id: r.position for r in resumed.lines().collect()} == {"a": "WR", "b": "TE"}
    allowed = {r.position: r.def_fp_allowed for r in resumed.view("points_allowed").collect()}
    assert allowed == {"WR": 10.0, "TE": 5.0}


def test_state_lies_on_disk_and_the_session_keeps_its_settings(spark):
    landing = scratch_path(spark, "landing").replace("file:", "")
    root = scratch_path(spark, "stream").replace("file:", "")
    write_batch(spark, landing, "f1", [feed_row("a", 1, T0, 10.0)])
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    run(spark, landing, root)
    assert {name: spark.conf.get(name, None) for name in STATE_STORE} == before
    # RocksDB commits a partition's state as an archive, the store in memory as a delta file.
    state = {os.path.splitext(name)[1] for name in os.listdir(f"{root}/_checkpoint/state/0/0")}
    assert ".zip" in state and ".delta" not in state


def test_a_feed_without_rows_gives_an_empty_table(spark):
    curation = FeedCuration(spark, scratch_path(spark, "lines"), scratch_path(spark, "checkpoint"))
    assert curation.lines().columns == [*FEED_COLUMNS, "versions"] and curation.lines().count() == 0
