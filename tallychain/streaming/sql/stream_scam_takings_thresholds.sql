WITH payments AS (
    SELECT scam_id, line_id, unnest([1, 10, 100]) AS threshold_coins,
        sum(value) OVER (PARTITION BY scam_id ORDER BY loaded_at, line_id) AS so_far
    FROM transactions JOIN scam_links ON address = to_address WHERE value > 0
)
SELECT scam_id, threshold_coins, first(line_id ORDER BY so_far) AS line_id, min(so_far) AS running_value
FROM payments WHERE so_far >= threshold_coins * 1000000000000000000::DECIMAL(38, 0) GROUP BY ALL
