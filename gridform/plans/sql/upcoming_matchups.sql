SELECT g.*, d.def_fp_allowed, d.def_fp_prev1, d.def_fp_roll3, d.def_fp_roll5
FROM next_games g LEFT JOIN latest_defense d
  ON g.league_id = d.league_id AND g.season = d.season AND g.position = d.position
 AND g.def_team = d.def_team
