WITH numbers AS (
    SELECT number, count(*) AS n, lead(number) OVER (ORDER BY number) AS above
    FROM latest_blocks WHERE number IS NOT NULL GROUP BY number
)
SELECT 'gap' AS finding, number + 1 AS first_number, above - 1 AS last_number,
    above - 1 - number AS block_count
FROM numbers WHERE above - 1 > number
UNION ALL
SELECT 'fork', number, number, n FROM numbers WHERE n > 1
UNION ALL
SELECT 'broken_link', number, number, count(*)
FROM latest_blocks b
WHERE number - 1 IN (SELECT number FROM numbers)
    AND NOT EXISTS (FROM latest_blocks p WHERE p.number = b.number - 1 AND p.hash = b.parent_hash)
GROUP BY number
