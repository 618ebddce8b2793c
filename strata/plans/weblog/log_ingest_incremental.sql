SELECT log_file, line_no, remote_addr, remote_user, time_local, ts, request, status, body_bytes_sent, http_referer, http_user_agent,
       first_received >= TIMESTAMPTZ '2024-04-30 00:00:00+00' AS is_new
FROM log JOIN (SELECT log_file, line_no, min(received_at) AS first_received FROM access_log GROUP BY ALL) USING (log_file, line_no)
WHERE valid
