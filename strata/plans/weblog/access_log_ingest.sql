SELECT log_file, line_no, remote_addr, remote_user, time_local, ts, request, status, body_bytes_sent,
       http_referer, http_user_agent
FROM log WHERE valid
