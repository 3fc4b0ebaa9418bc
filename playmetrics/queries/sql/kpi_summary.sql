SELECT *, 1000 * revenue::DOUBLE / nullif(active_users, 0) AS rpm,
       100 * active_users / nullif(signed_up_users, 0) AS retention_rate_pct
FROM (
    SELECT count(DISTINCT user_id) AS active_users, (SELECT count(*) FROM listeners) AS signed_up_users,
           coalesce(sum(revenue), 0)::DECIMAL(28, 6) AS revenue
    FROM plays
)
