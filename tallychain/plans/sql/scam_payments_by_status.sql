WITH payments AS (
    SELECT month, scam_id, value, (
        SELECT status FROM fetches f
        WHERE f.scam_id = l.scam_id AND status IS NOT NULL
            AND epoch_us(fetched_at) <= t.block_timestamp * 1000000
        ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1
    ) AS status
    FROM transfers t JOIN scam_links l ON address = to_address
)
SELECT month, status, count(*) AS payment_count, sum(value)::TEXT::DOUBLE AS total_value,
    count(DISTINCT scam_id) AS scam_count
FROM payments GROUP BY month, status
