WITH labels AS (
    SELECT scam_id, list(DISTINCT category ORDER BY category) AS categories,
        list(DISTINCT status ORDER BY status) AS statuses
    FROM scams GROUP BY scam_id
)
SELECT row_number() OVER (ORDER BY sum(value) DESC, scam_id)::INT AS rank, scam_id,
    sum(value)::TEXT::DOUBLE / 1e20 AS value_scaled, count(*) AS tx_count, categories, statuses
FROM scam_pairs JOIN labels USING (scam_id) GROUP BY scam_id, categories, statuses
QUALIFY rank <= 10
