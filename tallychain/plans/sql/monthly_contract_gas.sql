SELECT month, sum(gas)::BIGINT AS total_gas, count(*) AS tx_count, total_gas / tx_count AS avg_gas
FROM transactions JOIN contracts ON address = to_address
WHERE gas IS NOT NULL GROUP BY month
