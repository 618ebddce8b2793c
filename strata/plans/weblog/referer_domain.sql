SELECT log_file, line_no, domain FROM log WHERE n_tokens >= 12
