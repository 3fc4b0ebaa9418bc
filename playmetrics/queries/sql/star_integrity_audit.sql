WITH orphans(finding, key_value) AS (
    SELECT 'orphan_track', track_id::TEXT FROM plays ANTI JOIN tracks USING (track_id)
    UNION ALL SELECT 'orphan_user', user_id::TEXT FROM plays ANTI JOIN listeners USING (user_id)
    UNION ALL SELECT 'orphan_platform', platform_id::TEXT FROM plays ANTI JOIN platforms USING (platform_id)
    UNION ALL SELECT 'orphan_date', listen_date::TEXT FROM plays ANTI JOIN calendar_days ON listen_date = time_key
)
SELECT finding, key_value, 0::BIGINT AS dimension_rows, count(*) AS streams
FROM orphans WHERE key_value IS NOT NULL GROUP BY finding, key_value
UNION ALL
SELECT if(count(DISTINCT t) = 1, 'repeated_track', 'conflicting_track'), t.track_id::TEXT, count(*),
       (SELECT count(*) FROM plays WHERE plays.track_id = t.track_id)
FROM tracks t GROUP BY t.track_id HAVING count(*) > 1
