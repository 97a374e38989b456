WITH outcomes AS (
    SELECT source, line_id, CASE
        WHEN coalesce(line, '') = '' THEN 'blank'
        WHEN len(texts) <> width THEN 'field_count'
        WHEN source = 'transaction_lines' AND times[12] IS NULL THEN 'bad_number'
        WHEN source = 'block_lines' AND integers[13] IS NULL THEN 'bad_number'
        ELSE 'valid'
    END AS outcome
    FROM split_lines
    JOIN (
        VALUES ('transaction_lines', 15), ('block_lines', 19), ('contract_lines', 6), ('scam_lines', 8)
    ) AS layouts (source, width) USING (source)
)
SELECT source, outcome, count(*) AS line_count, min(line_id) AS first_line_id,
    count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM outcomes GROUP BY source, outcome
