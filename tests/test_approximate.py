"""Approximate aggregates stay within their stated error against exact answers."""

from __future__ import annotations

import math
import os

from frames import data_root, duckdb_frame

from gridform.plans import features
from gridform.plans.oracles import shared_prefix

PREFIX = shared_prefix()


def test_percentiles_lie_within_the_nearest_rank_band(spark):
    base = os.path.join(data_root(), "sf0.01")
    exact = duckdb_frame(base, PREFIX + """
        SELECT league_id, season, position, week, list_sort(list(fp)) AS values
        FROM slice_lines WHERE fp IS NOT NULL GROUP BY ALL""")
    values = {(r.league_id, r.season, r.position, r.week): list(r["values"]) for _, r in exact.iterrows()}
    got = features.approx_points_percentiles_job(spark, base).collect()
    assert len(got) == len(values)

    def nearest_rank(xs, q):
        q = min(max(q, 0.0), 1.0)
        return xs[max(1, math.ceil(q * len(xs))) - 1]

    for r in got:
        xs = values[(r.league_id, r.season, r.position, r.week)]
        assert r.lines == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert nearest_rank(xs, q - 0.01) <= v <= nearest_rank(xs, q + 0.01), (q, v)


def test_distinct_players_within_five_percent(spark):
    base = os.path.join(data_root(), "sf0.01")
    exact = duckdb_frame(base, PREFIX + """
        SELECT league_id, season, count(*) AS lines, count(DISTINCT player_id) AS players
        FROM lines GROUP BY ALL""")
    want = {(r.league_id, r.season): (r.lines, r.players) for _, r in exact.iterrows()}
    got = features.approx_distinct_players_job(spark, base).collect()
    assert len(got) == len(want)
    for r in got:
        lines, players = want[(r.league_id, r.season)]
        assert r.lines == lines
        assert abs(r.players - players) <= 0.05 * players
