, training AS (
  SELECT h.league_id, h.season, h.position, h.target_fp, h.fp_prev1
  FROM history h JOIN defense d
    ON h.league_id = d.league_id AND h.season = d.season AND h.position = d.position
   AND h.def_team = d.def_team AND h.week = d.week
  WHERE h.fp_prev1 IS NOT NULL AND h.fp_roll3 IS NOT NULL AND h.fp_roll5 IS NOT NULL
    AND h.fp_season_avg IS NOT NULL AND h.target_fp IS NOT NULL AND d.def_fp_prev1 IS NOT NULL
    AND d.def_fp_roll3 IS NOT NULL AND d.def_fp_roll5 IS NOT NULL
)
SELECT league_id, season, position, count(*) AS rows, avg(abs(target_fp - 2 * fp_prev1)) AS mae
FROM training GROUP BY ALL
