SELECT http_user_agent AS user_agent, count(*) AS pv FROM log WHERE valid GROUP BY http_user_agent
