, firsts AS (
  SELECT * FROM (
    SELECT league_id, player_id, season, week, game_id, updated_at,
           row_number() OVER (PARTITION BY league_id, player_id, season, week ORDER BY updated_at) AS rn
    FROM player_week_stats)
  WHERE rn = 1
), games AS (SELECT DISTINCT game_id, kickoff_at FROM game_schedule)
SELECT f.league_id, f.player_id, f.season, f.week, f.game_id, g.kickoff_at, f.updated_at,
       (epoch_us(f.updated_at) - epoch_us(g.kickoff_at)) / 3600000000.0 AS delay_hours
FROM firsts f JOIN games g USING (game_id)
WHERE f.updated_at > g.kickoff_at + INTERVAL 7 DAY
