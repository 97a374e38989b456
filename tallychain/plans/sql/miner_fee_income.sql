SELECT miner, t.month, sum(gas * gas_price) AS total_fee, count(*) AS tx_count,
    count(DISTINCT block_hash) AS block_count
FROM latest_transactions t JOIN latest_blocks b ON b.hash = t.block_hash
WHERE gas IS NOT NULL AND gas_price IS NOT NULL GROUP BY ALL
