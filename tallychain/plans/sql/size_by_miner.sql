SELECT miner, sum(size)::BIGINT AS total_size, count(*) AS block_count FROM blocks GROUP BY miner
