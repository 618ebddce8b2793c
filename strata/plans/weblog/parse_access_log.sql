SELECT log_file, line_no, remote_addr, remote_user, time_local, request, status, body_bytes_sent,
       http_referer, http_user_agent, valid
FROM log
