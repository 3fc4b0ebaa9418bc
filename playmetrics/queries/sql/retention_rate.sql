SELECT country, count(*) AS signed_up_users, count(*) FILTER (played) AS active_users,
       100 * active_users / signed_up_users AS retention_rate_pct
FROM (SELECT country, user_id IN (SELECT user_id FROM plays) AS played FROM listeners)
GROUP BY country
