SELECT ledger, id, amount FROM entries WHERE ledger IN ('purchase', 'sell')
