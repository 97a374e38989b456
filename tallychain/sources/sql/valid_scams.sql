SELECT line_id, scam_id, category, address FROM scams
