SELECT listen_date, listen_hour, platform_id, count(*) AS streams,
       coalesce(sum(listen_duration_sec) FILTER (listen_duration_sec >= 0), 0)::BIGINT AS listened_sec
FROM plays
WHERE listen_date IS NOT NULL AND listen_hour BETWEEN 0 AND 23
GROUP BY ALL
