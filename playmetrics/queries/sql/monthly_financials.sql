SELECT month_start,
       coalesce(sum(revenue) FILTER (revenue > 0), 0)::DECIMAL(28, 6) AS gross_revenue,
       coalesce(sum(revenue) FILTER (revenue < 0), 0)::DECIMAL(28, 6) AS clawbacks,
       (gross_revenue + clawbacks)::DECIMAL(28, 6) AS net_revenue,
       coalesce(sum(revenue) FILTER (is_subscriber), 0)::DECIMAL(28, 6) AS subscriber_revenue,
       count(listen_date) - count(revenue) AS unpriced_streams,
       (sum(net_revenue) OVER (PARTITION BY year(month_start) ORDER BY month_start))::DECIMAL(28, 6) AS ytd_revenue
FROM ${calendar_months} LEFT JOIN ${calendar_plays} USING (month_start)
GROUP BY month_start
