SELECT * FROM opponents
