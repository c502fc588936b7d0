SELECT league_id, season, position, week, count(*) AS lines, count(DISTINCT player_id) AS players,
       coalesce(sum(fp), 0.0) AS total_fp, avg(fp) AS avg_fp, max(fp) AS max_fp,
       count(*) FILTER (WHERE fp IS NULL) AS null_fp_lines
FROM slice_lines GROUP BY ALL
