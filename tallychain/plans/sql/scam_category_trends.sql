WITH totals AS (SELECT month, category, sum(value) AS total FROM scam_pairs GROUP BY ALL)
SELECT month, category, total::TEXT::DOUBLE / 1e20 AS value_scaled,
    total::TEXT::DOUBLE / nullif(sum(total) OVER (PARTITION BY month), 0)::TEXT::DOUBLE AS month_share,
    row_number() OVER (PARTITION BY month ORDER BY total DESC, category)::INT AS month_rank,
    (sum(total) OVER (PARTITION BY category ORDER BY month))::TEXT::DOUBLE / 1e20 AS running_scaled
FROM totals
