SELECT league_id, season, position, def_team, week, def_fp_allowed, def_fp_prev1, def_fp_roll3, def_fp_roll5
FROM defense
