"""Players' shares of their team's work at a position."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridform import SLICE

SHARES = {"target_share": "targets", "reception_share": "receptions", "rush_share": "rushing_attempts"}
"""Each share and the stat that it divides."""


def player_usage_share(lines: DataFrame) -> DataFrame:
    """Per line: the player's share of the targets, receptions and rushes of the
    team's players at the position that week, and each share's change since the
    player's previous line in the slice, whatever its team.

    A share is null if the player's own value is, or if the team has none.  Pass
    stored ``lines``: they are read twice, for the team totals (combined before
    their shuffle, however many players a team lists) and for the shares.
    """
    keys = [*SLICE, "week", "team"]
    totals = lines.groupBy(*keys).agg(*[F.sum(stat).alias(f"_{stat}") for stat in SHARES.values()])
    totals = totals.select(*[F.col(k).alias(f"_{k}") for k in keys], *[f"_{stat}" for stat in SHARES.values()])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    shares = {share: F.when(F.col(f"_{stat}") != 0, F.col(stat) / F.col(f"_{stat}")) for share, stat in SHARES.items()}
    shared = lines.join(totals, same).select(*SLICE, "player_id", "week", "player_name", "team",
                                             *[share.alias(name) for name, share in shares.items()])
    by_week = Window.partitionBy(*SLICE, "player_id").orderBy("week")
    return shared.select("*", *[(F.col(s) - F.lag(s).over(by_week)).alias(f"{s}_change") for s in SHARES])
