SELECT reason, count(*) AS records FROM (
  SELECT CASE WHEN n_tokens < 12 THEN 'short_line'
              WHEN status IS NULL THEN 'bad_status'
              WHEN status >= 400 THEN 'error_status'
              WHEN ts IS NULL THEN 'bad_time'
              ELSE 'ok' END AS reason
  FROM log) GROUP BY reason
