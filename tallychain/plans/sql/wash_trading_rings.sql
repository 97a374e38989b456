WITH RECURSIVE edges AS MATERIALIZED (
    SELECT month, value, from_address AS src, to_address AS dst FROM transfers
),
reach AS (
    FROM edges
    UNION
    SELECT month, value, r.src, e.dst FROM reach r JOIN edges e USING (month, value) WHERE e.src = r.dst
),
members AS (
    SELECT month, value, src AS address, min(dst) AS ring_id, count(*) AS ring_size
    FROM (FROM reach INTERSECT SELECT month, value, dst, src FROM reach) GROUP BY ALL
),
inside AS (
    SELECT month, value, a.ring_id, count(*) AS transfer_count
    FROM edges JOIN members a USING (month, value) JOIN members b USING (month, value)
    WHERE a.address = src AND b.address = dst AND a.ring_id = b.ring_id GROUP BY ALL
)
SELECT * FROM members JOIN inside USING (month, value, ring_id)
