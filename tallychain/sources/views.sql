-- The typed views of an archive, in DuckDB's SQL. Lists count from 1.
-- Statements turn amounts into doubles by way of text, since the direct cast can be a digit off.
WITH split_lines AS NOT MATERIALIZED (
    SELECT
        *,
        string_split(line, ',') AS texts,
        [CASE WHEN regexp_full_match(t, '[\s\v]*[+-]?[0-9]+[\s\v]*')
              THEN try_cast(t AS BIGINT) END FOR t IN texts] AS integers,
        [CASE WHEN i BETWEEN 0 AND 253402300799 THEN i END FOR i IN integers] AS times,
        [CASE WHEN regexp_full_match(t, '[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*')
              THEN try_cast(t AS DECIMAL(38, 0)) END FOR t IN texts] AS amounts
    FROM (
        SELECT 'transaction_lines' AS source, line_id, loaded_at, line FROM transaction_lines
        UNION ALL SELECT 'block_lines', line_id, loaded_at, line FROM block_lines
        UNION ALL SELECT 'contract_lines', line_id, loaded_at, line FROM contract_lines
        UNION ALL SELECT 'scam_lines', line_id, NULL, line FROM scam_lines
    )
),
transactions AS (
    SELECT
        line_id, loaded_at, texts[1] AS hash, integers[2] AS nonce, texts[3] AS block_hash,
        integers[4] AS block_number, integers[5] AS transaction_index, texts[6] AS from_address,
        texts[7] AS to_address, amounts[8] AS value, integers[9] AS gas, amounts[10] AS gas_price,
        texts[11] AS input, times[12] AS block_timestamp,
        make_timestamp(times[12] * 1000000)::DATE AS day, strftime(day, '%Y-%m') AS month
    FROM split_lines
    WHERE source = 'transaction_lines' AND len(texts) = 15 AND times[12] IS NOT NULL
),
latest_transactions AS (
    SELECT * FROM transactions WHERE hash <> ''
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY loaded_at DESC, line_id DESC) = 1
),
transfers AS (
    SELECT *, row_number() OVER (
        ORDER BY block_timestamp, block_number NULLS LAST, transaction_index NULLS LAST, hash
    ) AS ledger_place
    FROM latest_transactions
    WHERE value > 0 AND from_address <> '' AND to_address <> '' AND from_address <> to_address
),
legs AS (
    SELECT to_address AS address, from_address AS counterparty, true AS incoming, * FROM transfers
    UNION ALL SELECT from_address, to_address, false, * FROM transfers
),
token_transfers AS (
    SELECT
        hash, to_address AS token, from_address AS sender, '0x' || lower(input[35:74]) AS receiver,
        [try_cast('0x' || d AS INT)::HUGEINT FOR d IN string_split(right(input, 64), '')] AS digits,
        try(list_reduce(digits, lambda number, digit: number * 16 + digit)::DECIMAL(38, 0)) AS amount,
        month
    FROM latest_transactions
    WHERE to_address <> '' AND regexp_full_match(lower(input), '0xa9059cbb[0-9a-f]{128}')
),
blocks AS (
    SELECT
        line_id, loaded_at, integers[1] AS number, texts[2] AS hash, texts[3] AS parent_hash,
        texts[10] AS miner, amounts[11] AS difficulty, amounts[12] AS total_difficulty,
        integers[13] AS size, integers[15] AS gas_limit, integers[16] AS gas_used,
        times[17] AS block_time, integers[18] AS transaction_count,
        strftime(make_timestamp(times[17] * 1000000), '%Y-%m') AS month
    FROM split_lines
    WHERE source = 'block_lines' AND len(texts) = 19 AND integers[13] IS NOT NULL
),
latest_blocks AS (
    SELECT * FROM blocks WHERE hash <> ''
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY loaded_at DESC, line_id DESC) = 1
),
contracts AS (
    SELECT line_id, texts[1] AS address
    FROM split_lines WHERE source = 'contract_lines' AND len(texts) = 6
),
quoted_contract_lines AS (
    SELECT
        *,
        [CASE WHEN t LIKE '"%' THEN replace(t[2:-3], '""', '"') ELSE t[1:-2] END
         FOR t IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^,"]*),')] AS texts
    FROM contract_lines
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),){6}')
),
catalog AS (
    SELECT
        texts[1] AS address, line_id, try_cast(texts[6] AS BIGINT) AS block_number,
        texts[2] AS bytecode,
        list_sort(list_distinct([s FOR s IN string_split(texts[3], ',') IF s <> ''])) AS signatures,
        CASE lower(texts[4]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_token,
        CASE lower(texts[5]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_collectible,
        len(string_split(line, ',')) <> 6 AS recovered
    FROM quoted_contract_lines
    WHERE address <> '' AND block_number IS NOT NULL
        AND regexp_full_match(texts[6], '[\s\v]*[+-]?[0-9]+[\s\v]*')
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY loaded_at DESC, line_id DESC) = 1
),
scams AS (
    SELECT
        line_id, texts[1] AS scam_id, texts[3] AS url, texts[5] AS category, texts[7] AS address,
        texts[8] AS status,
        translate(url, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            .regexp_replace('^https?://', '')
            .regexp_extract('^[^/?#:]*')
            .regexp_replace('^www\.', '') AS host
    FROM split_lines WHERE source = 'scam_lines' AND len(texts) = 8
),
scam_links AS (SELECT DISTINCT scam_id, address FROM scams WHERE address <> ''),
scam_addresses AS (SELECT DISTINCT address FROM scam_links),
scam_pairs AS (
    SELECT t.*, s.line_id AS scam_line_id, s.scam_id, s.category, s.address
    FROM transactions t JOIN scams s ON s.address = t.to_address
    WHERE t.value IS NOT NULL
),
fetches AS (SELECT DISTINCT * FROM scam_feed WHERE scam_id IS NOT NULL),
series_elements AS (
    SELECT file_id, run_id, series, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS elements
        FROM report_files
    )
    WHERE list_bool_and([json_type(e) = 'ARRAY' FOR e IN elements])
),
series_points AS (
    SELECT
        *, try_cast((element ->> 0) || '-01' AS DATE) AS month_start, element ->> 1 AS number,
        CASE WHEN series = 'count' AND regexp_full_match(number, '\s*[+-]?[0-9]+\s*')
             THEN try_cast(number AS BIGINT) END AS tx_count,
        CASE WHEN series = 'mean' AND regexp_full_match(number, '\s*[-+.0-9eE]+\s*')
             THEN try_cast(number AS DOUBLE) END AS avg_value
    FROM series_elements
    WHERE json_array_length(element) = 2 AND regexp_full_match(element ->> 0, '[0-9]{4}-[0-9]{2}')
        AND year(month_start) > 0 AND (tx_count IS NOT NULL OR isfinite(avg_value))
)
