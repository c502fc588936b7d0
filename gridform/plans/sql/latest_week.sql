SELECT league_id, season, position, max(week) AS max_week, max(week) + 1 AS upcoming_week
FROM slice_lines GROUP BY ALL
