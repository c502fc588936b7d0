SELECT DISTINCT league_id, season, position, week FROM slice_lines
