WITH gaps AS (
    SELECT *, block_timestamp
        - lag(block_timestamp) OVER (PARTITION BY from_address ORDER BY block_timestamp) AS gap
    FROM transactions
    WHERE from_address <> '' AND epoch_us(loaded_at) <= (block_timestamp + 604800) * 1000000
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800)
        OVER (PARTITION BY from_address ORDER BY block_timestamp) AS burst
    FROM gaps
)
SELECT from_address, min(block_timestamp) AS start_time, max(block_timestamp) AS end_time,
    count(*) AS tx_count, sum(value)::TEXT::DOUBLE AS total_value
FROM numbered GROUP BY from_address, burst
