SELECT month_start, count(DISTINCT user_id) AS active_users
FROM ${calendar_months} LEFT JOIN ${calendar_plays} USING (month_start)
GROUP BY ALL
