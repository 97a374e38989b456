WITH named AS (
    SELECT scam_id, addresses, translate(
        unnest(hosting.nameservers), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS nameserver
    FROM fetches
),
servers AS (
    SELECT nameserver, count(DISTINCT scam_id) AS scam_count,
        list_distinct([a FOR a IN flatten(list(addresses)) IF a <> '']) AS addresses
    FROM named WHERE nameserver <> '' GROUP BY nameserver
),
payments AS (
    SELECT nameserver, value
    FROM (SELECT nameserver, unnest(addresses) AS to_address FROM servers) JOIN transfers USING (to_address)
)
SELECT nameserver, scam_count, len(addresses) AS address_count, count(value) AS payment_count,
    coalesce(sum(value), 0)::TEXT::DOUBLE AS total_value
FROM servers LEFT JOIN payments USING (nameserver) GROUP BY ALL
