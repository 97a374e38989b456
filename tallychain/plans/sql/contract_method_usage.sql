WITH calls AS (
    SELECT *, lower(regexp_extract(input, '^0x[0-9a-fA-F]{8}')) AS selector
    FROM latest_transactions JOIN catalog ON address = to_address
)
SELECT address, selector, count(*) AS call_count,
    count(DISTINCT nullif(from_address, '')) AS sender_count, avg(gas) AS avg_gas,
    bool_or(list_contains(signatures, selector)) AS declared
FROM calls GROUP BY address, selector
