SELECT month, count(*) FILTER (NOT is_weekend) AS weekday_streams, count(*) FILTER (is_weekend) AS weekend_streams,
       count(*) AS total_streams
FROM ${calendar_plays}
GROUP BY ALL
