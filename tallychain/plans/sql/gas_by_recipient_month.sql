SELECT to_address AS address, month, sum(gas)::DECIMAL(38, 0) AS total_gas, count(*) AS tx_count
FROM transactions WHERE gas IS NOT NULL GROUP BY ALL
