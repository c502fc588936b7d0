SELECT league_id, season, position, player_id, week, fp FROM slice_lines
