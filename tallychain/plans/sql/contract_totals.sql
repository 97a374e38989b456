SELECT c.line_id AS contract_line_id, address, sum(value) AS total_value, count(*) AS tx_count
FROM transactions JOIN contracts c ON address = to_address
WHERE value IS NOT NULL GROUP BY ALL
