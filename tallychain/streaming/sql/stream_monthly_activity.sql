SELECT month, count(*) AS tx_count, sum(value)::TEXT::DOUBLE / count(value) AS avg_value,
    sum(gas_price)::TEXT::DOUBLE / count(gas_price) AS avg_gas_price
FROM transactions GROUP BY month
