WITH RECURSIVE ties AS MATERIALIZED (
    SELECT a.scam_id, b.scam_id AS other FROM scams a JOIN scams b USING (address) WHERE address <> ''
    UNION
    SELECT a.scam_id, b.scam_id FROM scams a JOIN scams b USING (host) WHERE host <> ''
),
reach AS (
    SELECT scam_id, scam_id AS reached FROM scams
    UNION
    SELECT r.scam_id, other FROM reach r JOIN ties ON ties.scam_id = reached
),
members AS (
    SELECT scam_id, min(reached) AS campaign_id, count(*) AS scam_count FROM reach GROUP BY scam_id
),
takings AS (
    SELECT campaign_id, count(DISTINCT address) AS addresses, sum(value) AS total
    FROM (SELECT DISTINCT campaign_id, address FROM members JOIN scam_links USING (scam_id))
    LEFT JOIN transfers ON to_address = address GROUP BY campaign_id
)
SELECT scam_id, campaign_id, scam_count, coalesce(addresses, 0) AS address_count,
    coalesce(total, 0)::TEXT::DOUBLE AS campaign_value
FROM members LEFT JOIN takings USING (campaign_id)
