SELECT game_id, league_id, season, week, game_type, kickoff_at, home_team, away_team,
       home_score, away_score, status
FROM game_schedule
