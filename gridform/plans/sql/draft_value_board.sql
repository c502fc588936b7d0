, totals AS (
  SELECT league_id, season, position, player_id, arg_max_null(player_name, week) AS player_name,
         coalesce(sum(fp), 0.0) AS total_fp
  FROM slice_lines GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY league_id, season, position ORDER BY round(total_fp, 6) DESC, player_id)
            <= CASE WHEN position IN ('RB', 'WR') THEN 24 ELSE 12 END AS fixed
  FROM totals
), started AS (
  SELECT *, fixed OR (position != 'QB' AND row_number() OVER (
              PARTITION BY league_id, season, fixed, position = 'QB'
              ORDER BY round(total_fp, 6) DESC, player_id, position) <= 12) AS starter
  FROM placed
), valued AS (
  SELECT *, coalesce(max(total_fp) FILTER (NOT starter) OVER (PARTITION BY league_id, season, position), 0.0) AS replacement_fp
  FROM started
)
SELECT league_id, season,
       row_number() OVER (PARTITION BY league_id, season
                          ORDER BY round(total_fp - replacement_fp, 6) DESC, player_id, position) AS overall_rank,
       position, player_id, player_name, total_fp, starter, replacement_fp, total_fp - replacement_fp AS value
FROM valued
