, totals AS (
  SELECT league_id, season, position, player_id, arg_max_null(player_name, week) AS player_name,
         count(*) AS games, coalesce(sum(fp), 0.0) AS total_fp
  FROM slice_lines GROUP BY ALL
)
SELECT * FROM (
  SELECT league_id, season, position,
         row_number() OVER (PARTITION BY league_id, season, position
                            ORDER BY round(total_fp, 9) DESC, player_id) AS rank,
         player_id, player_name, games, total_fp
  FROM totals)
WHERE rank <= 10
