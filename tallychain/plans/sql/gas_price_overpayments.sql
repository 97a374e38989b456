WITH offers AS (FROM latest_transactions WHERE gas_price > 0 AND block_hash <> ''),
usual AS (
    SELECT block_hash, list(gas_price ORDER BY gas_price)[(count(*) + 1) // 2] AS block_median
    FROM offers GROUP BY block_hash HAVING count(*) >= 5
)
SELECT hash, block_hash, from_address, gas_price, block_median,
    (gas * (gas_price - block_median))::DECIMAL(38, 0) AS excess_fee
FROM offers JOIN usual USING (block_hash) WHERE gas_price >= 10 * block_median
