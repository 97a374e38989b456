WITH offers AS (
    SELECT min(address) AS address, len(signatures) AS size, unnest(signatures) AS signature
    FROM catalog WHERE len(signatures) >= 5 GROUP BY signatures
)
SELECT a.address AS address_a, b.address AS address_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM offers a JOIN offers b ON a.signature = b.signature AND a.address < b.address
GROUP BY a.address, b.address, a.size, b.size HAVING similarity >= 0.8
