SELECT hash, line_id, from_address, to_address, value, block_timestamp, month
FROM transactions WHERE hash <> ''
QUALIFY row_number() OVER (PARTITION BY hash ORDER BY loaded_at, line_id) = 1
