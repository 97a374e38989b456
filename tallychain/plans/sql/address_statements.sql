SELECT address, hash, row_number() OVER statement AS position,
    CASE WHEN incoming THEN value ELSE -value END AS delta, sum(delta) OVER statement AS running_net
FROM legs WINDOW statement AS (PARTITION BY address ORDER BY ledger_place)
