SELECT *, 1000 * revenue::DOUBLE / nullif(active_users, 0) AS rpm
FROM (
    SELECT month_start, is_subscriber, coalesce(sum(revenue), 0)::DECIMAL(28, 6) AS revenue,
           count(DISTINCT user_id) AS active_users
    FROM ${calendar_plays}
    GROUP BY ALL
)
