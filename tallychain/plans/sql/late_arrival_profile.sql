WITH delays AS (
    SELECT month, loaded_at, floor(epoch(loaded_at))::BIGINT - block_timestamp AS delay
    FROM transactions
)
SELECT month, count(*) AS line_count, count(*) FILTER (delay > 604800) AS late_count,
    max(delay) AS max_delay,
    list(loaded_at ORDER BY loaded_at)[(99 * count(*) + 99) // 100] AS settled_at
FROM delays GROUP BY month
