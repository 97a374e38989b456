WITH marked AS (
    SELECT month, value, line_id IN (SELECT line_id FROM latest_transactions) AS is_current
    FROM transactions
)
SELECT month, count(*) AS line_count, count(*) FILTER (is_current) AS current_count,
    (line_count - current_count) / nullif(current_count, 0) AS count_inflation,
    coalesce(sum(value), 0)::TEXT::DOUBLE AS line_value,
    coalesce(sum(value) FILTER (is_current), 0)::TEXT::DOUBLE AS current_value,
    coalesce(sum(value) FILTER (NOT is_current), 0)::TEXT::DOUBLE
        / nullif(current_value, 0) AS value_inflation
FROM marked GROUP BY month
