SELECT request, count(DISTINCT remote_addr) AS ips FROM log
WHERE valid AND request IN (SELECT page FROM pages) GROUP BY request
