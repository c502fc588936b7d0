, bounds AS (
  SELECT league_id, season, position, min(week) AS first_week, max(week) AS last_week
  FROM slice_lines GROUP BY ALL
), as_of AS (
  SELECT league_id, season, position, unnest(range(first_week, last_week + 1)) AS as_of_week FROM bounds
), ranked AS (
  SELECT a.as_of_week, s.*,
         row_number() OVER (PARTITION BY s.league_id, s.season, s.position, s.player_id, a.as_of_week
                            ORDER BY s.week DESC) AS r
  FROM as_of a JOIN slice_lines s
    ON s.league_id = a.league_id AND s.season = a.season AND s.position = a.position
   AND s.week <= a.as_of_week
)
SELECT league_id, season, position, as_of_week, player_id,
       arg_max_null(player_name, week) AS player_name, arg_max_null(recent_team, week) AS team,
       as_of_week + 1 AS week, arg_max_null(fp, week) AS fp_prev1,
       avg(fp) FILTER (WHERE r <= 3) AS fp_roll3, avg(fp) FILTER (WHERE r <= 5) AS fp_roll5,
       avg(fp) AS fp_season_avg
FROM ranked GROUP BY league_id, season, position, as_of_week, player_id
