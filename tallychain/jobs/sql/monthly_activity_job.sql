SELECT month, count(*) AS tx_count, sum(value)::TEXT::DOUBLE / count(value) AS avg_value
FROM transactions GROUP BY month
