WITH edges AS (SELECT DISTINCT from_address AS src, to_address AS dst FROM transfers)
SELECT a.src AS address, count(*) AS loop_count
FROM edges a JOIN edges b ON b.src = a.dst JOIN edges c ON c.src = b.dst AND c.dst = a.src
GROUP BY a.src
