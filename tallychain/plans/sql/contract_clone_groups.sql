SELECT first(address ORDER BY c.block_number, address) AS original_address,
    count(DISTINCT address) AS contract_count,
    min(c.block_number) AS first_block, max(c.block_number) AS last_block,
    count(hash) AS tx_count, coalesce(sum(value), 0)::TEXT::DOUBLE AS total_value
FROM catalog c LEFT JOIN latest_transactions ON to_address = address
WHERE bytecode NOT IN ('', '0x') GROUP BY bytecode HAVING contract_count > 1
