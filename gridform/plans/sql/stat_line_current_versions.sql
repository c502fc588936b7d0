, version_counts AS (
  SELECT league_id, player_id, season, week, count(DISTINCT updated_at) AS versions
  FROM player_week_stats GROUP BY ALL
)
SELECT c.*, v.versions
FROM current_rows c JOIN version_counts v USING (league_id, player_id, season, week)
