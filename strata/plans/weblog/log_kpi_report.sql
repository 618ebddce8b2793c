SELECT 'page_views' AS kpi, request AS key, count(*) AS value FROM log
  WHERE valid AND request IN (SELECT page FROM pages) GROUP BY request
UNION ALL
SELECT 'page_unique_ips', request, count(DISTINCT remote_addr) FROM log
  WHERE valid AND request IN (SELECT page FROM pages) GROUP BY request
UNION ALL
SELECT 'hourly_views', hour, count(*) FROM log WHERE valid AND hour IS NOT NULL GROUP BY hour
UNION ALL
SELECT 'user_agent_views', http_user_agent, count(*) FROM log WHERE valid GROUP BY http_user_agent
UNION ALL
SELECT 'referer_domain_views', domain, count(*) FROM log WHERE valid GROUP BY domain
