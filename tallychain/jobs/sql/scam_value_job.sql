SELECT CASE WHEN grouping(scam_id) = 1 THEN 'month_category' ELSE 'scam' END AS report,
    month, category, scam_id, sum(value)::TEXT::DOUBLE / 1e20 AS value_scaled, count(*) AS tx_count
FROM scam_pairs GROUP BY GROUPING SETS ((month, category), (scam_id))
