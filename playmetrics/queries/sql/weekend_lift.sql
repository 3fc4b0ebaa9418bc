SELECT month, avg(streams) FILTER (NOT is_weekend) AS per_weekday, avg(streams) FILTER (is_weekend) AS per_weekend_day,
       per_weekend_day / nullif(per_weekday, 0) AS weekend_ratio
FROM ${daily_streams}
GROUP BY month
