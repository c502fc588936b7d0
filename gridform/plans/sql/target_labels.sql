SELECT league_id, season, position, player_id, week, fp AS target_fp, opponent_team AS def_team
FROM slice_lines WHERE week >= 2
