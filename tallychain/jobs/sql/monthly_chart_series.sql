WITH points AS (
    SELECT 'count' AS series, month, count(*) AS tx_count, NULL AS avg_value
    FROM transactions GROUP BY month
    UNION ALL
    SELECT 'mean', month, NULL, sum(value)::TEXT::DOUBLE / count(*)
    FROM transactions WHERE value IS NOT NULL GROUP BY month
)
SELECT row_number() OVER (PARTITION BY series ORDER BY month)::INT AS position, series,
    (month || '-01')::DATE AS month_start, tx_count, avg_value
FROM points QUALIFY position <= 200
