SELECT cohort_month, month_start, date_diff('month', cohort_month, month_start) AS months_since,
       count(*) AS cohort_size, count(played) AS active_users, 100 * active_users / cohort_size AS retention_pct
FROM (SELECT user_id, date_trunc('month', signup_date)::DATE AS cohort_month FROM listeners)
JOIN ${calendar_months} ON month_start >= cohort_month
LEFT JOIN (SELECT DISTINCT user_id, month_start, true AS played FROM ${calendar_plays}) USING (user_id, month_start)
GROUP BY cohort_month, month_start
