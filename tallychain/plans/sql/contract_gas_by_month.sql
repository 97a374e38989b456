SELECT c.line_id AS contract_line_id, month, address, sum(gas)::BIGINT AS total_gas,
    count(*) AS tx_count
FROM transactions JOIN contracts c ON address = to_address
WHERE gas IS NOT NULL GROUP BY ALL
