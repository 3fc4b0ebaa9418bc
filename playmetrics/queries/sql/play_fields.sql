-- The names of the ten play fields.
SELECT unnest(['user_id', 'track_id', 'platform_id', 'listen_date', 'listen_hour', 'stream_source',
               'listen_duration_sec', 'is_skipped', 'is_liked', 'is_subscriber']) AS column_name
