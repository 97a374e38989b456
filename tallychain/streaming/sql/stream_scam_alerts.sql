SELECT hash, scam_id, line_id, from_address, to_address, value, block_timestamp
FROM transactions JOIN scam_links ON address = to_address WHERE hash <> '' AND value > 0
QUALIFY row_number() OVER (PARTITION BY hash, scam_id ORDER BY loaded_at, line_id) = 1
