SELECT line_id, to_address, value, gas, gas_price, block_timestamp, month FROM transactions
