WITH kinds AS (
    SELECT *, left(month, 4) AS year, CASE
        WHEN to_address = '' THEN 'creation'
        WHEN to_address IN (FROM scam_addresses) THEN 'scam'
        WHEN to_address IN (SELECT address FROM catalog) THEN 'contract'
        ELSE 'account'
    END AS own_kind
    FROM transactions
)
SELECT coalesce(month, year, 'all') AS period, coalesce(own_kind, 'all') AS kind,
    count(*) AS tx_count, sum(value)::TEXT::DOUBLE AS total_value,
    count(DISTINCT nullif(to_address, '')) AS recipient_count
FROM kinds GROUP BY ROLLUP (year, month), ROLLUP (own_kind) HAVING count(*) > 0
