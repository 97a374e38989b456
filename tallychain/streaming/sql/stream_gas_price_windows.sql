WITH windowed AS (
    SELECT gas_price, (block_timestamp // 900 - unnest([0, 1, 2, 3])) * 900 AS start_time
    FROM transactions
    WHERE gas_price IS NOT NULL AND epoch_us(loaded_at) <= (block_timestamp + 604800) * 1000000
)
SELECT start_time, count(*) AS tx_count, sum(gas_price)::TEXT::DOUBLE / count(*) AS avg_gas_price,
    max(gas_price) AS max_gas_price
FROM windowed GROUP BY start_time
