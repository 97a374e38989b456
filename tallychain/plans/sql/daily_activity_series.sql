WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM transactions
)
SELECT day, count(line_id) AS tx_count, coalesce(sum(value), 0)::TEXT::DOUBLE AS total_value,
    avg(count(line_id)) OVER (ORDER BY day ROWS 6 PRECEDING) AS avg_count_7d,
    (sum(count(line_id)) OVER (ORDER BY day))::BIGINT AS running_count
FROM days LEFT JOIN transactions USING (day) GROUP BY day
