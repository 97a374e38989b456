WITH RECURSIVE addresses AS MATERIALIZED (
    SELECT address, bool_and(incoming) AS sends_nothing, count(*) OVER () AS n FROM legs GROUP BY address
),
shares AS MATERIALIZED (
    SELECT from_address, to_address,
        sum(value)::TEXT::DOUBLE / (sum(sum(value)) OVER (PARTITION BY from_address))::TEXT::DOUBLE AS share
    FROM transfers GROUP BY from_address, to_address
),
scores AS (
    SELECT *, 0 AS step, 1 / n AS score FROM addresses
    UNION ALL
    SELECT address, sends_nothing, n, step + 1,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(sends_nothing, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT to_address AS address, sum(score * share) AS received
        FROM scores JOIN shares ON from_address = scores.address GROUP BY to_address
    ) USING (address)
    WHERE step < 20
)
SELECT address, score FROM scores WHERE step = 20
