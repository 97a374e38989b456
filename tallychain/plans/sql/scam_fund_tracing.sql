WITH RECURSIVE trails AS (
    SELECT address, 0 AS hops, 0::BIGINT AS arrival FROM scam_addresses
    UNION ALL
    SELECT to_address, hops + 1, min(block_timestamp)
    FROM trails JOIN transfers ON from_address = address AND block_timestamp >= arrival
    WHERE hops < 5 GROUP BY to_address, hops
)
SELECT address, min(hops) AS hops, min(arrival) AS earliest_time
FROM trails WHERE address NOT IN (FROM scam_addresses) GROUP BY address
