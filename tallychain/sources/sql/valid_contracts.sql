SELECT line_id, address FROM contracts
