SELECT o.*, d.def_fp_allowed, d.def_fp_prev1, d.def_fp_roll3, d.def_fp_roll5
FROM next_opponents o JOIN latest_defense d
  ON o.league_id = d.league_id AND o.season = d.season AND o.position = d.position
 AND o.def_team = d.def_team
WHERE d.def_fp_prev1 IS NOT NULL AND d.def_fp_roll3 IS NOT NULL AND d.def_fp_roll5 IS NOT NULL
