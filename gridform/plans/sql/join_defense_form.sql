SELECT h.league_id, h.season, h.position, h.player_id, h.week, h.player_name, h.team,
       h.fp_prev1, h.fp_roll3, h.fp_roll5, h.fp_season_avg, h.target_fp, h.def_team,
       d.def_fp_allowed, d.def_fp_prev1, d.def_fp_roll3, d.def_fp_roll5
FROM history h LEFT JOIN defense d
  ON h.league_id = d.league_id AND h.season = d.season AND h.position = d.position
 AND h.def_team = d.def_team AND h.week = d.week
