SELECT file_id, preview, row_number() OVER (
        PARTITION BY file_id, preview ORDER BY if(preview = 'sorted', month_start, NULL), place
    )::INT AS position,
    series, month_start, tx_count, avg_value,
    count(*) OVER (PARTITION BY file_id, preview)::INT AS series_length
FROM (SELECT *, unnest(['saved', 'sorted']) AS preview FROM series_points)
QUALIFY position <= if(preview = 'saved', 5, 50)
