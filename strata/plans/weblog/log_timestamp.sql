SELECT log_file, line_no, time_local, ts FROM log WHERE n_tokens >= 12
