WITH RECURSIVE neighbours AS MATERIALIZED (
    SELECT address, counterparty FROM legs UNION SELECT address, address FROM legs
),
labels AS (
    SELECT DISTINCT address, address AS label, true AS changed FROM neighbours
    UNION ALL
    SELECT n.address, min(label), min(label) < min(label) FILTER (n.address = counterparty)
    FROM neighbours n JOIN labels ON labels.address = counterparty
    WHERE (SELECT bool_or(changed) FROM labels) GROUP BY n.address
)
SELECT address, min(label) AS component, count(*) OVER whole AS component_size,
    count(*) FILTER (address IN (FROM scam_addresses)) OVER whole AS scam_addresses
FROM labels GROUP BY address WINDOW whole AS (PARTITION BY min(label))
