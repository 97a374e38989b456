SELECT t.line_id, b.line_id AS block_line_id, t.hash, t.block_hash, b.miner
FROM transactions t LEFT JOIN blocks b
    ON b.hash = t.block_hash AND b.hash <> ''
    AND abs(epoch_us(t.loaded_at) - epoch_us(b.loaded_at)) <= 604800000000
