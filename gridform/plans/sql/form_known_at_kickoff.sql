, targets AS (
  SELECT league_id, season, position, player_id, week, kickoff_at, fantasy_points_ppr AS target_fp
  FROM current_rows JOIN (SELECT DISTINCT game_id, kickoff_at FROM game_schedule) USING (game_id)
  WHERE position IN ('QB', 'RB', 'WR', 'TE')
), seen AS (
  SELECT t.league_id, t.season, t.position, t.player_id, t.week, f.position AS seen_position,
         f.fantasy_points_ppr AS fp, f.week AS earlier_week
  FROM targets t JOIN player_week_stats f
    ON f.league_id = t.league_id AND f.season = t.season AND f.player_id = t.player_id
   AND f.week < t.week AND f.updated_at < t.kickoff_at
  QUALIFY row_number() OVER (PARTITION BY t.league_id, t.season, t.position, t.player_id, t.week, f.week
                             ORDER BY f.updated_at DESC) = 1
), known AS (
  SELECT *, row_number() OVER (PARTITION BY league_id, season, position, player_id, week
                               ORDER BY earlier_week DESC) AS back
  FROM seen WHERE seen_position = position
), form AS (
  SELECT league_id, season, position, player_id, week, count(*) AS known_games,
         max(fp) FILTER (back = 1) AS fp_prev1, avg(fp) FILTER (back <= 3) AS fp_roll3,
         avg(fp) FILTER (back <= 5) AS fp_roll5, avg(fp) AS fp_season_avg
  FROM known GROUP BY ALL
)
SELECT league_id, season, position, player_id, week, kickoff_at, coalesce(known_games, 0) AS known_games,
       fp_prev1, fp_roll3, fp_roll5, fp_season_avg, target_fp
FROM targets LEFT JOIN form USING (league_id, season, position, player_id, week)
