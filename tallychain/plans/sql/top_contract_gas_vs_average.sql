WITH calls AS (
    SELECT to_address AS address, * FROM transactions WHERE to_address IN (SELECT address FROM contracts)
),
leaders AS (
    SELECT address, row_number() OVER (ORDER BY sum(value) DESC, address)::INT AS rank
    FROM calls WHERE value IS NOT NULL GROUP BY address QUALIFY rank <= 10
),
months AS (SELECT month, avg(gas) AS all_avg_gas FROM calls GROUP BY month)
SELECT address, month, rank, count(*) AS tx_count, avg(gas) AS avg_gas, all_avg_gas,
    avg(gas) / nullif(all_avg_gas, 0) AS gas_ratio
FROM calls JOIN leaders USING (address) JOIN months USING (month)
WHERE gas IS NOT NULL GROUP BY address, month, rank, all_avg_gas
