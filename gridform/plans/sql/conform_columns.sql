SELECT 'current' AS source, player_id, player_name, player_display_name, position, league_id,
       season, week, season_type, game_id, recent_team AS team, recent_team, opponent_team,
       completions, passing_attempts, passing_yards, passing_tds, interceptions,
       rushing_attempts, rushing_yards, rushing_tds, targets, receptions, receiving_yards,
       receiving_tds, fumbles_lost, fantasy_points, fantasy_points_ppr, updated_at
FROM player_week_stats
UNION ALL
SELECT 'archive', player_id, name, NULL, pos, league_id, season, week, NULL, NULL,
       team, recent_team, opponent, pass_completions, pass_attempts, pass_yards,
       pass_td, "int", rush_att, rush_yds, rush_td, targets, rec, rec_yds,
       rec_td, NULL, fantasy_points, fantasy_points_ppr, NULL
FROM archived_player_stats
