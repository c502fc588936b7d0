SELECT DISTINCT league_id, season, position FROM lines
