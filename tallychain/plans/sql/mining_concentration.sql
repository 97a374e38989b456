WITH miners AS (
    SELECT month, miner, count(*) AS n, sum(n) OVER (PARTITION BY month) AS total,
        sum(n) OVER (PARTITION BY month ORDER BY n DESC, miner) - n AS held_before
    FROM latest_blocks WHERE block_time IS NOT NULL AND miner <> '' GROUP BY month, miner
)
SELECT month, sum(n)::BIGINT AS block_count, count(*) AS miner_count,
    first(miner ORDER BY n DESC, miner) AS top_miner, max(n / total) AS top_share,
    sum(n * n) / sum(n) ** 2 AS concentration,
    count(*) FILTER (2 * held_before <= total) AS majority_miners
FROM miners GROUP BY month
