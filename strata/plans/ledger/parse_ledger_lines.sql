SELECT path, line_no, ledger, valid, id, quantity, unit_price, day, amount FROM parsed
