SELECT log_file, line_no, line FROM log WHERE valid
