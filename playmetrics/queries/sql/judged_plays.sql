-- Each play with a flag for every row rule that it breaks.
SELECT *,
       user_id IS NULL AS bad_user,
       NOT EXISTS (FROM tracks WHERE tracks.track_id = plays.track_id) AS bad_track,
       NOT EXISTS (FROM platforms WHERE platforms.platform_id = plays.platform_id) AS bad_platform,
       listen_date IS NULL AS bad_date,
       (listen_hour BETWEEN 0 AND 23) IS NOT TRUE AS bad_hour,
       (listen_duration_sec >= 0) IS NOT TRUE AS bad_duration,
       (stream_source IN ('Algorithmic', 'Editorial', 'Radio', 'Search')) IS NOT TRUE AS bad_source
FROM plays
