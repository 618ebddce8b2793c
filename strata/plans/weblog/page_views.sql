SELECT request, count(*) AS pv FROM log WHERE valid AND request IN (SELECT page FROM pages) GROUP BY request
