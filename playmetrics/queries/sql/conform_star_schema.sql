WITH listed(dimension, key) AS (
    SELECT 'dim_track', track_id::TEXT FROM tracks UNION SELECT 'dim_user', user_id::TEXT FROM listeners
    UNION SELECT 'dim_platform', platform_id::TEXT FROM platforms UNION SELECT 'dim_time', time_key::TEXT FROM calendar_days
), played AS (
    SELECT dimension, key, count(*) AS streams, sum(revenue) AS revenue
    FROM (
        SELECT unnest(['dim_track', 'dim_user', 'dim_platform', 'dim_time']) AS dimension,
               unnest([track_id::TEXT, user_id::TEXT, platform_id::TEXT, listen_date::TEXT]) AS key, revenue
        FROM plays
    )
    GROUP BY ALL
), members AS (
    SELECT dimension, CASE WHEN key IS NULL THEN 'unknown' WHEN is_listed THEN 'listed' ELSE 'placeholder' END AS origin,
           key, streams, revenue
    FROM (SELECT *, true AS is_listed FROM listed WHERE key IS NOT NULL) FULL JOIN played USING (dimension, key)
)
SELECT dimension, origin, if(origin = 'unknown', 1, count(key)) AS members, count(streams) AS played_members,
       coalesce(sum(streams), 0)::BIGINT AS streams, coalesce(sum(revenue), 0)::DECIMAL(28, 6) AS revenue
FROM unnest(['dim_track', 'dim_user', 'dim_platform', 'dim_time']) AS dimensions(dimension)
CROSS JOIN unnest(['listed', 'placeholder', 'unknown']) AS origins(origin)
LEFT JOIN members USING (dimension, origin)
GROUP BY dimension, origin
