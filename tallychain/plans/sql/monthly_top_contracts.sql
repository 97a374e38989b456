WITH ranked AS (
    SELECT month, (month || '-01')::DATE AS month_start, to_address AS address,
        sum(value)::TEXT::DOUBLE AS total_value,
        total_value / nullif(sum(sum(value)) OVER (PARTITION BY month), 0)::TEXT::DOUBLE AS share,
        row_number() OVER (PARTITION BY month ORDER BY sum(value) DESC, to_address) AS place
    FROM transactions WHERE value IS NOT NULL AND to_address IN (SELECT address FROM contracts)
    GROUP BY month, to_address
)
SELECT r.month, r.place::INT AS rank, r.address, r.total_value, r.share, earlier.place AS previous_rank
FROM ranked r
LEFT JOIN ranked earlier
    ON earlier.address = r.address AND earlier.month_start + INTERVAL 1 MONTH = r.month_start
WHERE r.place <= 10
