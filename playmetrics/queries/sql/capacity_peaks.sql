WITH hours AS (SELECT time_key AS listen_date, unnest(range(24)) AS listen_hour FROM calendar_days),
slots AS (SELECT *, unnest((SELECT list(platform_id) FROM platforms)) AS platform_id FROM hours),
loads AS (
    SELECT platform_id, listen_date, listen_hour, count(arrival_date) AS streams
    FROM slots LEFT JOIN plays USING (platform_id, listen_date, listen_hour)
    GROUP BY ALL
)
SELECT platform_id, date_trunc('month', listen_date)::DATE AS month_start, avg(streams) AS mean_streams,
       list(streams ORDER BY streams)[(95 * count(*) + 99) // 100] AS p95_streams, max(streams) AS peak_streams,
       first(listen_date ORDER BY streams DESC, listen_date, listen_hour) AS peak_date,
       first(listen_hour ORDER BY streams DESC, listen_date, listen_hour) AS peak_hour
FROM loads
GROUP BY 1, 2
