WITH sightings AS (
    SELECT scam_id, fetched_at, arg_max(status, fetch_id) AS status
    FROM fetches WHERE status IS NOT NULL GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY scam_id ORDER BY fetched_at)
        - row_number() OVER (PARTITION BY scam_id, status ORDER BY fetched_at) AS run
    FROM sightings
)
SELECT scam_id, (row_number() OVER in_time)::INT AS version, status, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER in_time AS valid_to, count(*) AS fetch_count
FROM runs GROUP BY scam_id, status, run
WINDOW in_time AS (PARTITION BY scam_id ORDER BY min(fetched_at))
