SELECT scam_id, to_address AS destination, count(*) AS transfer_count,
    sum(value)::TEXT::DOUBLE AS total_value, min(block_timestamp) AS first_time,
    total_value / (sum(sum(value)) OVER (PARTITION BY scam_id))::TEXT::DOUBLE AS share,
    count(*) OVER (PARTITION BY to_address) AS scams_served
FROM transfers t JOIN scam_links sender ON sender.address = from_address
WHERE NOT EXISTS (
    FROM scam_links own WHERE own.scam_id = sender.scam_id AND own.address = t.to_address
)
GROUP BY scam_id, to_address
