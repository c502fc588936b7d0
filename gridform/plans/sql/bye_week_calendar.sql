, regular AS (SELECT DISTINCT * FROM game_schedule WHERE game_type = 'REG')
, sides AS (
  SELECT league_id, season, week, home_team AS team FROM regular WHERE home_team IS NOT NULL
  UNION ALL
  SELECT league_id, season, week, away_team FROM regular WHERE away_team IS NOT NULL
), ranges AS (
  SELECT league_id, season, min(week) AS first_week, max(week) AS last_week FROM regular GROUP BY ALL
), teams AS (SELECT DISTINCT league_id, season, team FROM sides)
SELECT t.league_id, t.season, t.team, CAST(w.week AS INTEGER) AS week
FROM teams t JOIN ranges r USING (league_id, season),
     LATERAL (SELECT unnest(range(r.first_week, r.last_week + 1)) AS week) w
WHERE NOT EXISTS (SELECT 1 FROM sides s WHERE s.league_id = t.league_id AND s.season = t.season
                  AND s.team = t.team AND s.week = w.week)
