-- Shared CTEs: one row per access-log record with its parsed fields.
WITH records AS (
  SELECT log_file, line_no, any_value(line) AS line FROM access_log GROUP BY log_file, line_no
), tokenized AS (
  SELECT log_file, line_no, line, string_split(rtrim(line, ' '), ' ') AS t FROM records
), fields AS (
  SELECT log_file, line_no, line, len(t) AS n_tokens,
    CASE WHEN len(t) >= 12 THEN t[1] END AS remote_addr,
    CASE WHEN len(t) >= 12 THEN t[2] END AS remote_user,
    CASE WHEN len(t) >= 12 THEN substr(t[4], 2) END AS time_local,
    CASE WHEN len(t) >= 12 THEN t[7] END AS request,
    CASE WHEN len(t) >= 12 AND regexp_full_match(t[9], '-?[0-9]+') THEN TRY_CAST(t[9] AS INTEGER) END AS status,
    CASE WHEN len(t) >= 12 AND regexp_full_match(t[10], '-?[0-9]+') THEN TRY_CAST(t[10] AS BIGINT) END AS body_bytes_sent,
    CASE WHEN len(t) >= 12 THEN t[11] END AS http_referer,
    CASE WHEN len(t) >= 13 THEN t[12] || ' ' || t[13] WHEN len(t) >= 12 THEN t[12] END AS http_user_agent
  FROM tokenized
), parsed AS (
  SELECT *,
    coalesce(n_tokens >= 12 AND status IS NOT NULL AND status < 400, false) AS valid,
    CASE WHEN regexp_full_match(time_local,
           '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN try_strptime(time_local, '%d/%b/%Y:%H:%M:%S') END AS ts,
    CASE WHEN length(http_referer) < 8 THEN http_referer
         ELSE CASE WHEN strpos(replace(replace(replace(http_referer, '"', ''), 'http://', ''), 'https://', ''), '/') > 1
                   THEN split_part(replace(replace(replace(http_referer, '"', ''), 'http://', ''), 'https://', ''), '/', 1)
                   ELSE replace(replace(replace(http_referer, '"', ''), 'http://', ''), 'https://', '') END
    END AS domain
  FROM fields
), log AS (
  SELECT *, strftime(ts, '%Y%m%d%H') AS hour FROM parsed
), pages AS (
  SELECT unnest(['/', '/about', '/feed/', '/archive/', '/contact', '/posts/river-stones/', '/posts/lantern-notes/', '/tag/kettle/']) AS page
)
