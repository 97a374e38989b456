WITH calls AS (
    SELECT t.*, c.line_id AS listing FROM transactions t JOIN contracts c ON address = to_address
),
measures (report, measure) AS (
    SELECT 'monthly_count', count(*)::DOUBLE FROM transactions GROUP BY month
    UNION ALL
    SELECT 'monthly_mean', sum(value)::TEXT::DOUBLE / count(value) FROM transactions GROUP BY month
    UNION ALL
    (SELECT 'top_contracts', sum(value) FROM calls GROUP BY listing ORDER BY 2 DESC LIMIT 10)
    UNION ALL
    (SELECT 'top_miners', sum(size) FROM blocks GROUP BY miner ORDER BY 2 DESC LIMIT 10)
    UNION ALL
    SELECT 'gas_price', sum(gas_price) FROM transactions GROUP BY month
    UNION ALL
    SELECT 'contract_gas', sum(gas) FROM calls GROUP BY month
    UNION ALL
    SELECT 'scam_month_category', sum(value)::TEXT::DOUBLE / 1e20 FROM scam_pairs GROUP BY month, category
    UNION ALL
    SELECT 'scam', sum(value)::TEXT::DOUBLE / 1e20 FROM scam_pairs GROUP BY scam_id
)
SELECT report, count(measure) AS row_count, coalesce(sum(measure), 0) AS measure_total
FROM unnest([
    'monthly_count', 'monthly_mean', 'top_contracts', 'top_miners', 'gas_price', 'contract_gas',
    'scam_month_category', 'scam'
]) AS reports (report)
LEFT JOIN measures USING (report)
GROUP BY report
