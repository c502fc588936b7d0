SELECT * FROM latest_defense_coded
