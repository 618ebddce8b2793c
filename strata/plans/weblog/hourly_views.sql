SELECT hour, count(*) AS pv FROM log WHERE valid AND hour IS NOT NULL GROUP BY hour
