SELECT league_id, season, position, count(*) AS lines, count(DISTINCT player_id) AS players,
       count(DISTINCT week) AS weeks, min(week) AS first_week, max(week) AS max_week,
       count(*) FILTER (WHERE fantasy_points_ppr IS NULL) AS null_ppr_lines
FROM slice_lines GROUP BY ALL
