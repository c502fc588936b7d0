, rows_once AS (SELECT DISTINCT * FROM player_week_stats)
SELECT r.*, CASE
    WHEN r.player_id IS NULL OR r.league_id IS NULL OR r.season IS NULL OR r.week IS NULL
         OR r.recent_team IS NULL THEN 'null_key'
    WHEN r.opponent_team IS NULL THEN 'null_opponent'
    WHEN r.position IS NULL OR r.position NOT IN ('QB', 'RB', 'WR', 'TE', 'FB') THEN 'bad_position'
    WHEN r.opponent_team = r.recent_team THEN 'self_opponent'
    WHEN r.week < 1 THEN 'bad_week'
    WHEN r.game_id NOT IN (SELECT game_id FROM game_schedule WHERE game_id IS NOT NULL) THEN 'unknown_game'
  END AS reason
FROM rows_once r
WHERE reason IS NOT NULL
