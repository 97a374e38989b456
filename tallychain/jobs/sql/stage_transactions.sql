SELECT * EXCLUDE (loaded_at, input, day) FROM transactions
