SELECT month, sum(gas_price)::TEXT::DOUBLE AS total_gas_price, count(*) AS tx_count,
    total_gas_price / tx_count AS avg_gas_price
FROM transactions WHERE gas_price IS NOT NULL GROUP BY month
