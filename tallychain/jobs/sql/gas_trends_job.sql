WITH prices AS (
    SELECT month, sum(gas_price)::TEXT::DOUBLE AS total, count(*) AS n
    FROM transactions WHERE gas_price IS NOT NULL GROUP BY month
),
calls AS (
    SELECT month, sum(gas)::BIGINT AS total, count(*) AS n
    FROM transactions JOIN contracts ON address = to_address WHERE gas IS NOT NULL GROUP BY month
)
SELECT month,
    p.total AS total_gas_price, coalesce(p.n, 0) AS price_count, p.total / p.n AS avg_gas_price,
    c.total AS total_contract_gas, coalesce(c.n, 0) AS contract_count,
    c.total / c.n AS avg_contract_gas
FROM prices p FULL JOIN calls c USING (month)
