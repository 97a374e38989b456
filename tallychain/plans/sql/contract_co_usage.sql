WITH uses AS (
    SELECT address, from_address, count(*) OVER (PARTITION BY address) AS senders
    FROM transactions JOIN catalog ON address = to_address
    WHERE from_address <> '' GROUP BY address, from_address
)
SELECT a.address AS address_a, b.address AS address_b, count(*) AS shared_senders,
    a.senders AS senders_a, b.senders AS senders_b,
    count(*) * (SELECT count(DISTINCT from_address) FROM uses) / (a.senders * b.senders) AS lift
FROM uses a JOIN uses b ON a.from_address = b.from_address AND a.address < b.address
GROUP BY a.address, b.address, a.senders, b.senders HAVING count(*) >= 5
