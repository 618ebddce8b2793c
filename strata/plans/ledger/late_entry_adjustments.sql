, filed AS (
  SELECT ledger, amount, day, path FROM (
    SELECT *, row_number() OVER (PARTITION BY ledger, id ORDER BY path, line_no) AS copy_no
    FROM parsed WHERE valid AND ledger IN ('purchase', 'sell')) WHERE copy_no = 1
  UNION ALL
  SELECT ledger, amount, day, path FROM parsed WHERE valid AND ledger = 'other'
), signed AS (
  SELECT strftime(day, '%Y-%m') AS month, CASE WHEN ledger = 'sell' THEN amount ELSE -amount END AS amount,
         split_part(path, '/', 3) || '-' || split_part(path, '/', 4) > strftime(day, '%Y-%m') AS late
  FROM filed
)
SELECT month, CAST(coalesce(sum(amount) FILTER (WHERE NOT late), 0) AS BIGINT) AS profit_at_close,
       CAST(sum(amount) AS BIGINT) AS profit, CAST(coalesce(sum(amount) FILTER (WHERE late), 0) AS BIGINT) AS adjustment,
       count(*) FILTER (WHERE late) AS late_entries
FROM signed GROUP BY month
