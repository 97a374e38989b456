SELECT hash, line_id, loaded_at,
    (SELECT min(t.loaded_at) FROM transactions t WHERE t.hash = l.hash) AS first_loaded_at,
    block_hash, block_timestamp, from_address, to_address, value
FROM latest_transactions l
