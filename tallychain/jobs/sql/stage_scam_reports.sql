SELECT line_id, scam_id, url, host, category, address, status,
    regexp_full_match(address, '0x[0-9a-f]{40}') AS address_ok
FROM scams
