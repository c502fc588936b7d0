, totals AS (
  SELECT league_id, season, position, def_team, count(*) AS games,
         sum(def_fp_allowed) AS total_allowed, sum(def_fp_allowed) / count(*) AS avg_allowed
  FROM allowed GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY league_id, season, position
                             ORDER BY round(avg_allowed, 9) DESC, def_team) AS rank
FROM totals
