WITH entries AS (
    SELECT token, unnest([receiver, sender]) AS holder,
        unnest([amount, 0])::VARCHAR::BIGNUM AS credit, unnest([0, amount])::VARCHAR::BIGNUM AS debit
    FROM token_transfers WHERE amount IS NOT NULL
)
SELECT token, holder, count(*) AS transfer_count,
    try_cast(sum(credit)::VARCHAR AS DECIMAL(38, 0)) AS received,
    try_cast(sum(debit)::VARCHAR AS DECIMAL(38, 0)) AS sent, received - sent AS net
FROM entries GROUP BY token, holder
