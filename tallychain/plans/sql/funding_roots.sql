WITH RECURSIVE funders AS MATERIALIZED (
    SELECT address, CASE WHEN incoming THEN counterparty END AS funder FROM legs
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY ledger_place) = 1
),
trees AS (
    SELECT *, address AS root, 0::BIGINT AS depth FROM funders WHERE funder IS NULL
    UNION ALL
    SELECT f.*, root, depth + 1 FROM trees t JOIN funders f ON f.funder = t.address
)
SELECT *, count(*) OVER (PARTITION BY root) AS tree_size FROM trees
