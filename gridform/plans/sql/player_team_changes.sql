SELECT league_id, season, position, player_id, week, from_team, to_team FROM (
  SELECT league_id, season, position, player_id, week,
         lag(team) OVER w AS from_team, team AS to_team, row_number() OVER w AS r
  FROM slice_lines
  WINDOW w AS (PARTITION BY league_id, season, position, player_id ORDER BY week))
WHERE r > 1 AND from_team IS DISTINCT FROM to_team
