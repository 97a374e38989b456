SELECT miner, sum(size)::BIGINT AS total_size, count(*) AS block_count,
    sum(size) / nullif(sum(sum(size)) OVER (), 0) AS size_share,
    rank() OVER (ORDER BY sum(size) DESC) AS size_rank,
    rank() OVER (ORDER BY count(*) DESC) AS count_rank
FROM blocks GROUP BY miner
