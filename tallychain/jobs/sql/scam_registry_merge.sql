SELECT scam_id,
    any_value(url ORDER BY fetched_at DESC, fetch_id DESC) AS url,
    any_value(category ORDER BY fetched_at DESC, fetch_id DESC) AS category,
    any_value(status ORDER BY fetched_at DESC, fetch_id DESC) AS status,
    list_sort(list_distinct([a FOR a IN flatten(list(addresses)) IF a <> ''])) AS addresses,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM fetches GROUP BY scam_id
