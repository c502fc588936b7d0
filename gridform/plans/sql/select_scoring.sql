SELECT league_id, player_id, season, week, position, 'fantasy_points_ppr' AS points_column,
       CASE WHEN isnan(fantasy_points_ppr) THEN NULL ELSE fantasy_points_ppr END AS fp
FROM lines
