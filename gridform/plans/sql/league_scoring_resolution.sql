, labelled AS (
  SELECT league_id, scoring_label, coalesce(lower(scoring_label), 'ppr') AS label FROM league_directory
)
SELECT league_id, scoring_label, label,
       CASE WHEN label = 'ppr' THEN 'fantasy_points_ppr' ELSE 'fantasy_points' END AS points_column,
       label NOT IN ('ppr', 'standard', 'std', 'non_ppr') AS fallback
FROM labelled
