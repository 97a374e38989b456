SELECT address, row_number() OVER (ORDER BY sum(value) DESC, address) AS rank,
    sum(value)::TEXT::DOUBLE AS total_value, count(*) AS tx_count,
    address NOT IN (SELECT address FROM contracts) AS missed
FROM transactions JOIN catalog ON address = to_address
WHERE value IS NOT NULL GROUP BY address
