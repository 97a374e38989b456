WITH matches AS (
    SELECT scam_id, line_id, value, bool_or(to_address = address) AS exact
    FROM transactions JOIN scam_links
        ON translate(trim(to_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            = translate(trim(address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    WHERE value IS NOT NULL AND trim(address, ' ') <> '' GROUP BY ALL
)
SELECT scam_id,
    count(*) FILTER (NOT exact) AS missed_count,
    (sum(value) FILTER (NOT exact))::TEXT::DOUBLE AS missed_value,
    count(*) FILTER (exact) AS exact_count,
    coalesce(sum(value) FILTER (exact), 0)::TEXT::DOUBLE AS exact_value
FROM matches GROUP BY scam_id HAVING missed_count > 0
