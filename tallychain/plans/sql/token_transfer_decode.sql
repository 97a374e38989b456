SELECT hash, token, sender, receiver, amount, month FROM token_transfers
