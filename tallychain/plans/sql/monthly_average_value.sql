SELECT month, sum(value)::TEXT::DOUBLE / count(*) AS avg_value
FROM transactions WHERE value IS NOT NULL GROUP BY month
