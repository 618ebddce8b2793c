SELECT ledger, id, day, amount FROM entries WHERE day >= DATE '2021-03-01' AND day < DATE '2021-04-01'
