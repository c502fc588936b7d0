"""Periods of steady workload within a player's season."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from gridform import SLICE

TOLERANCE = 1e-9


def period_starts(workload: np.ndarray) -> list[int]:
    """Where the best periods of a series of counts begin.

    Counts within a period are taken to scatter around its mean like rare events
    do; each cut has to gain more than ``2 ln(n)``.  Among equally good series of
    cuts the fewest win, then the earliest.
    """
    x, n = np.asarray(workload, float), len(workload)
    sums = np.concatenate([[0], np.cumsum(x)])
    logs = np.concatenate([[0], np.cumsum(x * np.log(np.where(x > 0, x, 1)))])
    games = np.arange(n + 1) - np.arange(n + 1)[:, None]
    total = sums - sums[:, None]
    mean = np.where((total > 0) & (games > 0), total, 1) / np.where((total > 0) & (games > 0), games, 1)
    cost = np.where(games > 0, 2 * (logs - logs[:, None] - total * np.log(mean)), np.inf)
    price = 2 * np.log(n)
    # rest[k][i]: the least cost of the games from i on with k cuts.
    rest = [cost[:, n]]
    while len(rest) < n and len(rest) * price <= min(r[0] for r in rest) + TOLERANCE:
        rest.append((cost + price + rest[-1]).min(axis=1))
    most = min(r[0] for r in rest) + TOLERANCE
    cuts = next(k for k, r in enumerate(rest) if r[0] <= most)
    starts, spent = [0], 0.0
    for left in range(cuts, 0, -1):
        through = spent + cost[starts[-1]] + price
        starts.append(int(np.argmax(through + rest[left - 1] <= most)))
        spent = through[starts[-1]]
    return starts


@F.pandas_udf(ArrayType(IntegerType()))
def _starts(workloads: pd.Series) -> pd.Series:
    return workloads.map(period_starts)


def player_role_periods(lines: DataFrame) -> DataFrame:
    """Each player's season at a position, cut where the workload (passes, rushes and
    targets) changed for good: a row per period with its mean workload and the
    change against the period before.

    Lines with a missing count are left out.  A player's season has one line a week
    at most, so a group stays small however many players there are.
    """
    workload = F.col("passing_attempts") + F.col("rushing_attempts") + F.col("targets")
    seasons = lines.select(*SLICE, "player_id", "week", workload.alias("x")).where("x >= 0").groupBy(*SLICE, "player_id").agg(
        F.sort_array(F.collect_list(F.struct("week", "x"))).alias("games"))
    cut = seasons.withColumn("starts", _starts(F.transform("games", lambda game: game.x)))
    start, end = F.col("start"), F.coalesce(F.get("starts", F.col("at") + 1), F.size("games"))
    periods = cut.select("*", F.posexplode("starts").alias("at", "start")).withColumn("own", F.slice("games", start + 1, end - start))
    total = F.aggregate("own", F.lit(0).cast("long"), lambda sum_, game: sum_ + game.x)
    by_week = Window.partitionBy(*SLICE, "player_id").orderBy("period")
    return periods.select(
        *SLICE, "player_id", (F.col("at") + 1).alias("period"), F.get("own", F.lit(0)).week.alias("first_week"),
        F.element_at("own", -1).week.alias("last_week"), F.size("own").cast("long").alias("games"),
        (total / F.size("own")).alias("mean_workload"),
    ).withColumn("change", F.col("mean_workload") - F.lag("mean_workload").over(by_week))
