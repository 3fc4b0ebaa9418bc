SELECT *, 100 * users / sum(users) OVER (PARTITION BY month_start) AS share_pct
FROM (
    SELECT month_start, CASE is_subscriber WHEN true THEN 'Premium' WHEN false THEN 'Free' ELSE 'Unknown' END AS tier,
           count(DISTINCT user_id) AS users
    FROM ${calendar_plays}
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
