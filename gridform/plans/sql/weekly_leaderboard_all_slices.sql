SELECT * FROM (
  SELECT league_id, season, position, week,
         row_number() OVER (PARTITION BY league_id, season, position, week
                            ORDER BY fp DESC NULLS LAST, player_id) AS rank,
         player_id, player_name AS player, team, opponent_team AS opponent, fp AS fantasy_points,
         targets, receptions, receiving_yards, receiving_tds AS receiving_td,
         rushing_attempts, rushing_yards, rushing_tds AS rushing_td,
         passing_attempts AS pass_attempts, completions AS pass_completions, passing_yards,
         passing_tds AS passing_td, interceptions
  FROM slice_lines)
WHERE rank <= 10
