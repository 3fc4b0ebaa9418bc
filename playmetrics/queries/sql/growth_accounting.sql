WITH active AS (SELECT DISTINCT user_id, month_start FROM ${calendar_plays} WHERE user_id IS NOT NULL),
moves AS (
    SELECT month_start,
           CASE WHEN first_month IS NULL THEN 'churned' WHEN was_active THEN 'retained'
                WHEN first_month = month_start THEN 'new' ELSE 'returning' END AS move
    FROM (SELECT *, min(month_start) OVER (PARTITION BY user_id) AS first_month FROM active)
    FULL JOIN (SELECT user_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active FROM active)
        USING (user_id, month_start)
)
SELECT month_start, count(*) FILTER (move = 'new') AS new_users, count(*) FILTER (move = 'retained') AS retained_users,
       count(*) FILTER (move = 'returning') AS returning_users, count(*) FILTER (move = 'churned') AS churned_users,
       100 * churned_users / nullif(retained_users + churned_users, 0) AS churn_pct
FROM ${calendar_months} LEFT JOIN moves USING (month_start)
GROUP BY month_start
