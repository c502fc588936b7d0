SELECT *, row_number() OVER (PARTITION BY league_id, season, position
                             ORDER BY round(def_fp_roll3, 9) DESC NULLS LAST, def_team) AS rank
FROM latest_defense
