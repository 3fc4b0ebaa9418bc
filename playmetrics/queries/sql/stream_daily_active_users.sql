SELECT listen_date, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (listen_date = first_date) AS new_users
FROM (SELECT *, min(listen_date) OVER (PARTITION BY user_id) AS first_date FROM plays)
WHERE user_id IS NOT NULL AND listen_date IS NOT NULL
GROUP BY listen_date
