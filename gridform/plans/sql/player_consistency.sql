SELECT league_id, season, position, player_id, count(*) AS games, count(fp) AS scored_games,
       avg(fp) AS avg_fp, stddev_samp(fp) AS stddev_fp, min(fp) AS floor_fp, max(fp) AS ceiling_fp,
       CASE WHEN avg(fp) <> 0 THEN stddev_samp(fp) / avg(fp) END AS cv_fp
FROM slice_lines GROUP BY ALL
