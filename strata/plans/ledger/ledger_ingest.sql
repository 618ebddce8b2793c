SELECT ledger, id, quantity, unit_price, day, amount FROM entries
