SELECT from_address, count(*) AS tx_count, min(nonce) AS min_nonce, max(nonce) AS max_nonce,
    max(nonce) - min(nonce) - count(DISTINCT nonce) + 1 AS missing_count,
    count(*) - count(DISTINCT nonce) AS reused_count
FROM latest_transactions WHERE from_address <> '' AND nonce >= 0
GROUP BY from_address HAVING missing_count > 0 OR reused_count > 0
