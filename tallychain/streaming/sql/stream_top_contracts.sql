SELECT row_number() OVER (ORDER BY sum(value) DESC, to_address)::INT AS rank, to_address AS address,
    sum(value)::TEXT::DOUBLE AS total_value, count(*) AS tx_count
FROM transactions WHERE value IS NOT NULL AND to_address IN (SELECT address FROM contracts)
GROUP BY to_address QUALIFY rank <= 10
