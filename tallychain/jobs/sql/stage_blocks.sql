SELECT * EXCLUDE (loaded_at, month) FROM blocks
