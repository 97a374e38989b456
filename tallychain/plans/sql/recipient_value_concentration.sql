WITH received AS (
    SELECT month, sum(value) AS total, count(*) OVER (PARTITION BY month) AS n,
        row_number() OVER (PARTITION BY month ORDER BY sum(value)) AS i
    FROM transfers GROUP BY month, to_address
)
SELECT month, n AS recipient_count, sum(total)::TEXT::DOUBLE AS total_value,
    sum((2 * i - n - 1) * total)::TEXT::DOUBLE / (n * total_value) AS gini,
    (sum(total) FILTER (i > n - (n + 99) // 100))::TEXT::DOUBLE / total_value AS top_percent_share
FROM received GROUP BY month, n
