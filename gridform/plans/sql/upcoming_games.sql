SELECT * FROM next_games
