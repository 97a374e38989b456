WITH created AS (SELECT number, min(block_time) AS created_time FROM latest_blocks GROUP BY number)
SELECT address, created_time, count(hash) AS call_count, count(DISTINCT day) AS active_days,
    count(DISTINCT nullif(from_address, '')) AS sender_count,
    min(block_timestamp) AS first_call_time, max(block_timestamp) AS last_call_time,
    min(block_timestamp) - created_time AS seconds_to_first_call
FROM catalog c
LEFT JOIN created ON number = c.block_number
LEFT JOIN latest_transactions ON to_address = address
GROUP BY address, created_time
