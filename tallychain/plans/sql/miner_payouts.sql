SELECT from_address AS miner, month, count(*) AS payout_count,
    count(DISTINCT to_address) AS payee_count, sum(value)::TEXT::DOUBLE AS total_value
FROM transfers WHERE from_address IN (SELECT miner FROM blocks) GROUP BY ALL
