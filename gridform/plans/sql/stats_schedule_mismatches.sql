, games AS (SELECT DISTINCT * FROM game_schedule)
SELECT c.league_id, c.player_id, c.season, c.week, c.game_id, c.recent_team, c.opponent_team,
  CASE
    WHEN NOT EXISTS (SELECT 1 FROM games g WHERE g.game_id = c.game_id) THEN 'unknown_game'
    WHEN NOT EXISTS (SELECT 1 FROM games g WHERE g.game_id = c.game_id AND (
        (g.home_team = c.recent_team AND g.away_team = c.opponent_team)
        OR (g.home_team = c.opponent_team AND g.away_team = c.recent_team))) THEN 'side_mismatch'
    WHEN EXISTS (SELECT 1 FROM games g WHERE g.game_id = c.game_id AND (
        g.league_id IS DISTINCT FROM c.league_id OR g.season IS DISTINCT FROM c.season
        OR g.week IS DISTINCT FROM c.week)) THEN 'week_mismatch'
  END AS reason
FROM current_rows c
WHERE reason IS NOT NULL
