SELECT hour, request, count(*) AS pv FROM log
WHERE valid AND hour IS NOT NULL AND request IN (SELECT page FROM pages) GROUP BY hour, request
