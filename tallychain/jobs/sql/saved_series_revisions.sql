WITH numbers AS (
    SELECT file_id, month_start, arg_max(coalesce(tx_count::DOUBLE, avg_value), place) AS number
    FROM series_points GROUP BY ALL
), steps AS (
    SELECT file_id, run_id, series,
        lag(file_id) OVER (PARTITION BY series ORDER BY saved_at, file_id) AS previous_file_id
    FROM report_files WHERE file_id IN (SELECT file_id FROM numbers)
    QUALIFY previous_file_id IS NOT NULL
), old AS (
    SELECT s.file_id, month_start, number AS old_value
    FROM steps s JOIN numbers n ON n.file_id = s.previous_file_id
)
SELECT file_id, month_start, previous_file_id, run_id, series,
    CASE WHEN old_value IS NULL THEN 'added' WHEN number IS NULL THEN 'dropped' ELSE 'revised' END
        AS change,
    old_value, number AS new_value
FROM old FULL JOIN numbers USING (file_id, month_start) JOIN steps USING (file_id)
WHERE old_value IS DISTINCT FROM number
