WITH dated AS ${calendar_plays},
found AS (
    SELECT DISTINCT user_id, track_id, listen_date, stream_source
    FROM dated JOIN (SELECT user_id, track_id, min(listen_date) AS listen_date FROM dated GROUP BY ALL)
        USING (user_id, track_id, listen_date)
    WHERE listen_date <= (SELECT max(time_key) - 30 FROM calendar_days)
)
SELECT stream_source, count(*) AS discoveries, count(*) FILTER (came_back) AS replayed,
       100 * replayed / discoveries AS replay_pct
FROM (
    SELECT stream_source, EXISTS (
        FROM dated later
        WHERE later.user_id = found.user_id AND later.track_id = found.track_id AND NOT later.is_skipped
          AND later.listen_date - found.listen_date BETWEEN 1 AND 30
    ) AS came_back
    FROM found
)
GROUP BY stream_source
