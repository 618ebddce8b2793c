-- Shared CTEs: parsed ledger lines, counted entries and monthly totals.
WITH lines AS (
  SELECT path, line_no, line, split_part(path, '/', 2) AS ledger,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM ledger_files
), split AS (
  SELECT *, regexp_split_to_array(text, '[\t,]') AS f FROM lines
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS t_id,
    CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS t_qty,
    CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS t_price,
    CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[4] AS DATE) END AS t_day,
    CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[1] AS DATE) END AS e_day,
    CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS e_amount
  FROM split
), checked AS (
  SELECT *, TRY_CAST(CAST(t_qty AS HUGEINT) * t_price AS BIGINT) AS t_amount FROM typed
), flagged AS (
  SELECT *,
    coalesce(ledger IN ('purchase', 'sell') AND len(f) >= 4 AND t_id IS NOT NULL AND t_qty IS NOT NULL
             AND t_price IS NOT NULL AND t_day IS NOT NULL AND t_amount IS NOT NULL, false) AS trade_ok,
    coalesce(ledger = 'other' AND len(f) >= 2 AND e_day IS NOT NULL AND e_amount IS NOT NULL, false) AS expense_ok
  FROM checked
), parsed AS (
  SELECT path, line_no, line, ledger, trade_ok OR expense_ok AS valid,
    CASE WHEN trade_ok THEN t_id END AS id,
    CASE WHEN trade_ok THEN t_qty END AS quantity,
    CASE WHEN trade_ok THEN t_price END AS unit_price,
    CASE WHEN trade_ok THEN t_day WHEN expense_ok THEN e_day END AS day,
    CASE WHEN trade_ok THEN t_amount WHEN expense_ok THEN e_amount END AS amount
  FROM flagged
), entries AS (
  SELECT ledger, id, quantity, unit_price, day, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY ledger, id ORDER BY path, line_no) AS copy_no
    FROM parsed WHERE valid AND ledger IN ('purchase', 'sell')) WHERE copy_no = 1
  UNION ALL
  SELECT ledger, id, quantity, unit_price, day, amount FROM parsed WHERE valid AND ledger = 'other'
), totals AS (
  SELECT strftime(day, '%Y-%m') AS month, ledger, CAST(sum(amount) AS BIGINT) AS total
  FROM entries GROUP BY 1, 2
), profit AS (
  SELECT month,
    CAST(coalesce(sum(total) FILTER (WHERE ledger = 'sell'), 0) AS BIGINT) AS sell,
    CAST(coalesce(sum(total) FILTER (WHERE ledger = 'purchase'), 0) AS BIGINT) AS purchase,
    CAST(coalesce(sum(total) FILTER (WHERE ledger = 'other'), 0) AS BIGINT) AS other,
    count(DISTINCT ledger) AS ledgers
  FROM totals GROUP BY month
)
