, bounds AS (
  SELECT league_id, season, position, CAST(floor((min(week) + max(week)) / 2) AS INTEGER) AS mid_week
  FROM allowed GROUP BY ALL
), halves AS (
  SELECT a.league_id, a.season, a.position, a.def_team, max(b.mid_week) AS mid_week,
         count(*) FILTER (WHERE a.week <= b.mid_week) AS first_games,
         count(*) FILTER (WHERE a.week > b.mid_week) AS second_games,
         avg(a.def_fp_allowed) FILTER (WHERE a.week <= b.mid_week) AS first_half_avg,
         avg(a.def_fp_allowed) FILTER (WHERE a.week > b.mid_week) AS second_half_avg
  FROM allowed a JOIN bounds b USING (league_id, season, position)
  GROUP BY a.league_id, a.season, a.position, a.def_team
)
SELECT *, second_half_avg - first_half_avg AS change FROM halves
