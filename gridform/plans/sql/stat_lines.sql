-- Curated stat lines: the newest feed version of every player-week, else its
-- archived row under canonical names (exact repeats once).  Prefix of the
-- reference queries; defines the CTEs current_rows, lines, slice_lines (the
-- four modelled positions) and, per scoring, scored (lines with fp).
WITH current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY league_id, player_id, season, week ORDER BY updated_at DESC) AS rn
    FROM player_week_stats)
  WHERE rn = 1
), archive_rows AS (
  SELECT DISTINCT ON (league_id, player_id, season, week) * FROM archived_player_stats
), lines AS (
  SELECT 'current' AS source, player_id, player_name, player_display_name, position, league_id,
         season, week, season_type, game_id, recent_team AS team, recent_team, opponent_team,
         completions, passing_attempts, passing_yards, passing_tds, interceptions,
         rushing_attempts, rushing_yards, rushing_tds, targets, receptions, receiving_yards,
         receiving_tds, fumbles_lost, fantasy_points, fantasy_points_ppr, updated_at
  FROM current_rows
  UNION ALL
  SELECT 'archive', a.player_id, a.name, NULL, a.pos, a.league_id, a.season, a.week, NULL, NULL,
         a.team, a.recent_team, a.opponent, a.pass_completions, a.pass_attempts, a.pass_yards,
         a.pass_td, a."int", a.rush_att, a.rush_yds, a.rush_td, a.targets, a.rec, a.rec_yds,
         a.rec_td, NULL, a.fantasy_points, a.fantasy_points_ppr, NULL
  FROM archive_rows a
  WHERE NOT EXISTS (
    SELECT 1 FROM current_rows c
    WHERE c.league_id = a.league_id AND c.player_id = a.player_id
      AND c.season = a.season AND c.week = a.week)
), slice_lines AS (
  SELECT *, CASE WHEN isnan(fantasy_points_ppr) THEN NULL ELSE fantasy_points_ppr END AS fp
  FROM lines WHERE position IN ('QB', 'RB', 'WR', 'TE')
)
