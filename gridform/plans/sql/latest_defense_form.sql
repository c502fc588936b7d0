SELECT * FROM latest_defense
