SELECT league_id, season, position, week, player_id, ppr_rank, standard_rank,
       standard_rank - ppr_rank AS rank_change
FROM (
  SELECT *,
    row_number() OVER (PARTITION BY league_id, season, position, week
                       ORDER BY fp DESC NULLS LAST, player_id) AS ppr_rank,
    row_number() OVER (PARTITION BY league_id, season, position, week
                       ORDER BY CASE WHEN isnan(fantasy_points) THEN NULL ELSE fantasy_points END
                                DESC NULLS LAST, player_id) AS standard_rank
  FROM slice_lines)
