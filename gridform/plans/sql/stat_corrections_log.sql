, versions AS (
  SELECT DISTINCT league_id, player_id, season, week, updated_at, fantasy_points_ppr
  FROM player_week_stats
), ordered AS (
  SELECT league_id, player_id, season, week, updated_at,
         lag(updated_at) OVER w AS previous_updated_at,
         lag(fantasy_points_ppr) OVER w AS ppr_before,
         fantasy_points_ppr AS ppr_after
  FROM versions
  WINDOW w AS (PARTITION BY league_id, player_id, season, week ORDER BY updated_at)
)
SELECT *, ppr_after - ppr_before AS delta FROM ordered WHERE previous_updated_at IS NOT NULL
