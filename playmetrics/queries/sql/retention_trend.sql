SELECT *, 100 * active_users / nullif(signed_up_users, 0) AS retention_rate_pct
FROM (
    SELECT *, (SELECT count(*) FROM listeners WHERE signup_date <= last_day(month_start)) AS signed_up_users
    FROM ${monthly_active_users}
)
