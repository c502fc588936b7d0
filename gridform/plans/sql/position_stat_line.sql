SELECT league_id, season, position, player_id, player_name AS player, team,
       opponent_team AS opponent, week, fp AS fantasy_points,
       CASE WHEN position IN ('WR', 'TE') THEN targets END AS targets,
       CASE WHEN position IN ('WR', 'TE', 'RB') THEN receptions END AS receptions,
       CASE WHEN position IN ('WR', 'TE', 'RB') THEN receiving_yards END AS receiving_yards,
       CASE WHEN position IN ('WR', 'TE') THEN receiving_tds END AS receiving_td,
       CASE WHEN position = 'RB' THEN rushing_attempts END AS rushing_attempts,
       CASE WHEN position IN ('RB', 'QB') THEN rushing_yards END AS rushing_yards,
       CASE WHEN position = 'RB' THEN rushing_tds END AS rushing_td,
       CASE WHEN position = 'QB' THEN passing_attempts END AS pass_attempts,
       CASE WHEN position = 'QB' THEN completions END AS pass_completions,
       CASE WHEN position = 'QB' THEN passing_yards END AS passing_yards,
       CASE WHEN position = 'QB' THEN passing_tds END AS passing_td,
       CASE WHEN position = 'QB' THEN interceptions END AS interceptions
FROM slice_lines
