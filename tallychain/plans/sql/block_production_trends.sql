SELECT b.month, count(*) AS block_count, count(*) FILTER (b.transaction_count = 0) AS empty_blocks,
    avg(b.size) AS avg_size, sum(b.difficulty)::TEXT::DOUBLE / count(b.difficulty) AS avg_difficulty,
    sum(b.gas_used) FILTER (b.gas_limit > 0)
        / sum(b.gas_limit) FILTER (b.gas_limit > 0 AND b.gas_used IS NOT NULL) AS fullness,
    avg(b.block_time - parent.block_time) AS avg_interval
FROM latest_blocks b LEFT JOIN latest_blocks parent ON parent.hash = b.parent_hash
WHERE b.block_time IS NOT NULL GROUP BY b.month
