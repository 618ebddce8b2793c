SELECT log_file, line_no, request, remote_addr FROM log WHERE valid AND request IN (SELECT page FROM pages)
