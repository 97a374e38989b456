SELECT address, line_id, block_number, length(bytecode)::INT AS bytecode_length, signatures,
    is_token, is_collectible, recovered
FROM catalog
