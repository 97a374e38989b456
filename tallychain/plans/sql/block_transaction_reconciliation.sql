WITH found AS (SELECT block_hash, count(*) AS n FROM latest_transactions GROUP BY ALL)
SELECT coalesce(b.hash, f.block_hash) AS block_hash,
    CASE
        WHEN b.hash IS NULL THEN 'missing_block'
        WHEN transaction_count IS NULL THEN 'unknown_count'
        WHEN coalesce(n, 0) < transaction_count THEN 'too_few'
        WHEN coalesce(n, 0) > transaction_count THEN 'too_many'
    END AS finding,
    transaction_count AS declared_count, coalesce(n, 0) AS found_count
FROM latest_blocks b FULL JOIN found f ON b.hash = f.block_hash
WHERE finding IS NOT NULL
