SELECT row_number() OVER (ORDER BY sum(size) DESC, miner)::INT AS rank, miner,
    sum(size)::BIGINT AS total_size
FROM blocks GROUP BY miner
QUALIFY rank <= 10
