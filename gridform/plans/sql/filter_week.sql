SELECT league_id, season, position, player_id, week FROM slice_lines s
WHERE week = (SELECT max(week) FROM slice_lines m
              WHERE m.league_id = s.league_id AND m.season = s.season AND m.position = s.position)
