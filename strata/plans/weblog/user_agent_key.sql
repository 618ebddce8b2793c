SELECT log_file, line_no, http_user_agent AS user_agent FROM log WHERE n_tokens >= 12
