SELECT month, count(*) AS tx_count FROM transactions GROUP BY month
