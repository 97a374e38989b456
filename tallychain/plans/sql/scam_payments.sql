SELECT line_id, scam_line_id, scam_id, category, address, from_address, value, month FROM scam_pairs
