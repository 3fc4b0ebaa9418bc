SELECT time_key, count(DISTINCT user_id) FILTER (listen_date = time_key) AS users_1d,
       count(DISTINCT user_id) FILTER (listen_date > time_key - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
       100 * users_1d / nullif(users_28d, 0) AS stickiness_pct
FROM calendar_days
LEFT JOIN (SELECT DISTINCT user_id, listen_date FROM ${calendar_plays}) ON listen_date BETWEEN time_key - 27 AND time_key
GROUP BY time_key
