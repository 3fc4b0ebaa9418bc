SELECT user_id, track_id, platform_id, listen_date, listen_hour, stream_source,
       listen_duration_sec, is_skipped, is_liked, is_subscriber,
       concat_ws(',', if(bad_user, 'user', NULL), if(bad_track, 'track', NULL), if(bad_platform, 'platform', NULL),
                 if(bad_date, 'date', NULL), if(bad_hour, 'hour', NULL), if(bad_duration, 'duration', NULL),
                 if(bad_source, 'source', NULL)) AS reasons
FROM ${judged_plays}
WHERE reasons <> ''
