SELECT scam_id, sum(value)::TEXT::DOUBLE / 1e20 AS value_scaled, count(*) AS tx_count
FROM scam_pairs GROUP BY scam_id
