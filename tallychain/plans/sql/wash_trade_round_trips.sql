SELECT t.hash, t.from_address, t.to_address, t.value, back.hash AS return_hash,
    back.block_timestamp - t.block_timestamp AS seconds_between
FROM transfers t JOIN transfers back
    ON back.from_address = t.to_address AND back.to_address = t.from_address AND back.value = t.value
WHERE back.ledger_place > t.ledger_place AND seconds_between <= 604800
QUALIFY row_number() OVER (PARTITION BY t.hash ORDER BY back.ledger_place) = 1
