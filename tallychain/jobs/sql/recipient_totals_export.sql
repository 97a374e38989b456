SELECT unnest(['json', 'csv', 'parquet']) AS format, to_address AS address,
    sum(value) AS total_value, count(*) AS tx_count
FROM transactions WHERE value IS NOT NULL GROUP BY to_address
