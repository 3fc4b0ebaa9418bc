WITH months AS (
    SELECT month, count(*) AS day_count, sum(streams)::BIGINT AS streams, avg(streams) AS streams_per_day
    FROM ${daily_streams}
    GROUP BY month
)
SELECT *, 100 * (streams_per_day / (SELECT nullif(median(streams_per_day), 0) FROM months) - 1) AS lift_pct FROM months
