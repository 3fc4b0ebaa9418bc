SELECT country, count(*) AS streams, count(DISTINCT user_id) AS active_users,
       100 * streams / (SELECT count(*) FROM plays) AS share_pct
FROM plays LEFT JOIN listeners USING (user_id)
GROUP BY country
