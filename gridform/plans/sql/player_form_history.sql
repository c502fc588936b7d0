SELECT * EXCLUDE (prev_week) FROM history
