SELECT month, count(*) AS tx_count, sum(value) AS total_value, count(value) AS value_count,
    sum(gas_price) AS total_gas_price, count(gas_price) AS price_count,
    max(loaded_at) AS last_loaded_at
FROM transactions GROUP BY month
