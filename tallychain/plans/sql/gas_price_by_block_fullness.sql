SELECT b.month, least(10 * gas_used::HUGEINT // gas_limit, 9)::INT AS band,
    count(DISTINCT b.hash) AS block_count, count(gas_price) AS tx_count,
    sum(gas_price)::TEXT::DOUBLE / count(gas_price) AS avg_gas_price
FROM latest_blocks b LEFT JOIN latest_transactions t ON t.block_hash = b.hash
WHERE block_time IS NOT NULL AND gas_limit > 0 AND gas_used >= 0
GROUP BY ALL
