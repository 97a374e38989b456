WITH totals AS (
    SELECT to_address AS address, sum(value) AS total
    FROM transactions WHERE value IS NOT NULL GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY total DESC, address)::INT AS rank, address,
    total::TEXT::DOUBLE AS total_value
FROM totals JOIN contracts USING (address)
QUALIFY rank <= 10
