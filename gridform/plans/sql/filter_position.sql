SELECT league_id, player_id, season, week, position FROM lines WHERE position = 'WR'
