SELECT * FROM allowed
