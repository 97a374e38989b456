WITH payments AS (
    SELECT *, sum(value) OVER (PARTITION BY scam_id ORDER BY block_timestamp) AS so_far,
        sum(value) OVER (PARTITION BY scam_id) AS total,
        sum(value) OVER (PARTITION BY scam_id, day) AS day_total
    FROM transfers JOIN scam_links ON address = to_address
)
SELECT scam_id, count(*) AS payment_count, count(DISTINCT from_address) AS payer_count,
    sum(value)::TEXT::DOUBLE AS total_value,
    min(block_timestamp) AS first_time, max(block_timestamp) AS last_time,
    min(block_timestamp) FILTER (2 * so_far >= total) AS half_time,
    first(day ORDER BY day_total DESC, day) AS peak_day
FROM payments GROUP BY scam_id
