SELECT run_id, file_id, month_start, tx_count FROM series_points WHERE series = 'count'
