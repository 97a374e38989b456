SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY month_start, place)::INT AS position,
    run_id, series, month_start, tx_count, avg_value
FROM series_points
