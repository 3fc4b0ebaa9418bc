WITH timed AS (
    SELECT *, listen_date + to_hours(listen_hour) AS clock,
           (clock - lag(clock) OVER (PARTITION BY user_id ORDER BY clock) <= INTERVAL 1 HOUR) IS NOT TRUE AS opens
    FROM plays
    WHERE user_id IS NOT NULL AND listen_date IS NOT NULL AND listen_hour BETWEEN 0 AND 23
)
SELECT user_id, min(clock)::DATE AS start_date, hour(min(clock)) AS start_hour, count(DISTINCT clock) AS hour_count,
       count(*) AS streams, count(*) FILTER (is_skipped) AS skips,
       coalesce(sum(listen_duration_sec) FILTER (listen_duration_sec >= 0), 0)::BIGINT AS listened_sec
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY clock) AS session FROM timed)
GROUP BY user_id, session
