, games AS (SELECT DISTINCT * FROM game_schedule)
, sides AS (
  SELECT game_id, league_id, season, week, home_team AS team FROM games WHERE home_team IS NOT NULL
  UNION ALL
  SELECT game_id, league_id, season, week, away_team FROM games WHERE away_team IS NOT NULL
)
SELECT game_id, league_id, season, week, 'home_is_away' AS reason FROM games WHERE home_team = away_team
UNION ALL
SELECT game_id, league_id, season, week, 'null_side' FROM games WHERE home_team IS NULL OR away_team IS NULL
UNION ALL
SELECT DISTINCT s.game_id, s.league_id, s.season, s.week, 'team_twice_in_week'
FROM sides s JOIN sides o
  ON s.league_id = o.league_id AND s.season = o.season AND s.week = o.week
 AND s.team = o.team AND s.game_id <> o.game_id
UNION ALL
SELECT game_id, league_id, season, week, 'final_without_score' FROM games
WHERE status = 'final' AND (home_score IS NULL OR away_score IS NULL)
UNION ALL
SELECT game_id, league_id, season, week, 'score_before_kickoff' FROM games
WHERE status = 'scheduled' AND (home_score IS NOT NULL OR away_score IS NOT NULL)
