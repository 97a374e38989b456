WITH records AS (
    SELECT scam_id, unnest(any_value(addresses ORDER BY fetched_at DESC, fetch_id DESC)) AS address
    FROM fetches GROUP BY scam_id
),
entries AS (
    SELECT scam_id, address, CASE
        WHEN f.address IS NULL THEN 'list' WHEN l.address IS NULL THEN 'feed' ELSE 'both'
    END AS found_in
    FROM scam_links l
    FULL JOIN (SELECT DISTINCT * FROM records WHERE address <> '') f USING (scam_id, address)
)
SELECT scam_id, address, found_in, count(hash) AS payment_count,
    coalesce(sum(value), 0)::TEXT::DOUBLE AS total_value
FROM entries LEFT JOIN transfers ON to_address = address GROUP BY ALL
