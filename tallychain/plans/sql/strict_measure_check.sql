WITH measures AS (
    SELECT line_id, unnest(['value', 'gas', 'gas_price']) AS field, unnest(texts[8:10]) AS raw_text,
        unnest([amounts[8] IS NULL, integers[9] IS NULL, amounts[10] IS NULL]) AS unreadable
    FROM split_lines WHERE source = 'transaction_lines'
)
SELECT line_id, field, raw_text, month FROM measures JOIN transactions USING (line_id) WHERE unreadable
