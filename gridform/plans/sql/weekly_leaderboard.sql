, at_week AS (
  SELECT * FROM lines
  WHERE league_id = 1 AND season = 2025 AND position = 'WR'
    AND week = (SELECT max(week) FROM lines WHERE league_id = 1 AND season = 2025 AND position = 'WR')
)
SELECT player_name AS player, team, opponent_team AS opponent, week,
       CASE WHEN isnan(fantasy_points_ppr) THEN NULL ELSE fantasy_points_ppr END AS fantasy_points,
       targets, receptions, receiving_yards, receiving_tds AS receiving_td
FROM at_week
ORDER BY fantasy_points DESC NULLS LAST, player_id
LIMIT 10
