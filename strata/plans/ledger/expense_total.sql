SELECT month, total FROM totals WHERE ledger = 'other'
