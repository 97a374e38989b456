SELECT run_id, file_id, month_start, avg_value FROM series_points WHERE series = 'mean'
