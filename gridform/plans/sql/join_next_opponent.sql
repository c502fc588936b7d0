SELECT * FROM next_opponents
