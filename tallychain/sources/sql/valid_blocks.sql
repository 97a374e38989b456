SELECT line_id, miner, size FROM blocks
