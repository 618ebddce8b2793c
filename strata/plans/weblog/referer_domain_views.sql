SELECT domain, count(*) AS pv FROM log WHERE valid GROUP BY domain
