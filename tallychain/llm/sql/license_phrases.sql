WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), onward AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS wording
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
), found AS (
    SELECT doc_id, place, CASE
        WHEN wording = 'under the mit license ' THEN 'mit'
        WHEN wording = 'apache license version 2 ' THEN 'apache-2'
        WHEN starts_with(wording, 'cc by nc ') THEN 'cc-by-nc' END AS label
    FROM onward WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN found USING (doc_id) GROUP BY doc_id, n_words
