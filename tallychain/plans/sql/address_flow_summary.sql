SELECT address,
    count(*) FILTER (incoming) AS in_count, coalesce(sum(value) FILTER (incoming), 0) AS in_value,
    count(*) FILTER (NOT incoming) AS out_count,
    coalesce(sum(value) FILTER (NOT incoming), 0) AS out_value,
    in_value - out_value AS net_value, count(DISTINCT counterparty) AS counterparties,
    min(block_timestamp) AS first_time, max(block_timestamp) AS last_time
FROM legs GROUP BY address
