WITH active AS (
    SELECT DISTINCT from_address, min(month) OVER sender AS cohort_month,
        datediff('month', min(day) OVER sender, day)::INT AS months_since
    FROM transactions WHERE from_address <> '' WINDOW sender AS (PARTITION BY from_address)
),
cohorts AS (SELECT cohort_month, count(DISTINCT from_address) AS cohort_size FROM active GROUP BY ALL)
SELECT cohort_month, months_since, count(*) AS active_senders, cohort_size,
    count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
