WITH RECURSIVE linked AS MATERIALIZED (
    SELECT b.hash, b.number, p.hash AS parent
    FROM latest_blocks b LEFT JOIN latest_blocks p ON p.hash = b.parent_hash AND p.number = b.number - 1
    WHERE b.number IS NOT NULL
),
rooted AS (
    SELECT hash, number, hash AS root_hash FROM linked WHERE parent IS NULL
    UNION ALL
    SELECT l.hash, l.number, root_hash FROM rooted r JOIN linked l ON l.parent = r.hash
),
tips AS (SELECT root_hash, first(hash ORDER BY number DESC, hash) AS tip_hash FROM rooted GROUP BY ALL),
main AS (
    SELECT tip_hash AS hash FROM tips
    UNION ALL
    SELECT parent FROM main JOIN linked USING (hash) WHERE parent IS NOT NULL
)
SELECT hash, number, root_hash, tip_hash, hash IN (FROM main) AS on_main_chain
FROM rooted JOIN tips USING (root_hash)
