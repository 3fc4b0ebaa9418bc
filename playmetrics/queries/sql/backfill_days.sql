WITH delivered AS (FROM ${parse_play_lines} WHERE status = 'ok')
SELECT listen_date, was_replaced, count(*) AS streams, coalesce(sum(listen_duration_sec), 0)::BIGINT AS listened_sec
FROM (
    SELECT listen_date, listen_duration_sec, true AS was_replaced FROM delivered
    UNION ALL SELECT listen_date, listen_duration_sec, false FROM plays ANTI JOIN delivered USING (listen_date)
)
GROUP BY ALL
