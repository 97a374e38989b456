WITH payments AS (
    FROM transfers WHERE to_address IN (FROM scam_addresses) AND from_address NOT IN (FROM scam_addresses)
),
scams_paid AS (
    SELECT from_address, count(DISTINCT scam_id) AS scam_count
    FROM payments JOIN scam_links ON address = to_address GROUP BY ALL
)
SELECT from_address, count(DISTINCT to_address) AS address_count, scam_count,
    count(*) AS payment_count, sum(value)::TEXT::DOUBLE AS total_value,
    min(block_timestamp) AS first_time, max(block_timestamp) AS last_time
FROM payments JOIN scams_paid USING (from_address)
GROUP BY from_address, scam_count HAVING address_count > 1
