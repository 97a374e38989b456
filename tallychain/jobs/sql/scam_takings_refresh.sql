WITH lists AS (
    SELECT scam_id, addresses FROM fetches WHERE addresses IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY scam_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT scam_id, month, count(*) AS payment_count, sum(value)::VARCHAR::DOUBLE / 1e20 AS value_scaled
FROM transfers JOIN (SELECT DISTINCT scam_id, unnest(addresses) AS to_address FROM lists) USING (to_address)
GROUP BY scam_id, month
