WITH monthly AS ${monthly_active_users}
SELECT this.*, earlier.active_users AS previous_users,
       100 * (this.active_users - previous_users) / nullif(previous_users, 0) AS growth_pct
FROM monthly this LEFT JOIN monthly earlier ON earlier.month_start + INTERVAL 1 MONTH = this.month_start
