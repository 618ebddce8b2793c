SELECT log_file, line_no, hour FROM log WHERE hour IS NOT NULL
