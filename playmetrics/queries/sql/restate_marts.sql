WITH rated AS (
    SELECT 'before' AS phase, stream_source, is_skipped, listen_duration_sec / nullif(total_duration_sec, 0) AS heard
    FROM ${stage_streams} LEFT JOIN tracks USING (track_id)
    UNION ALL
    SELECT 'after', stream_source, is_skipped, listen_duration_sec / nullif(total_duration_sec, 0)
    FROM ${stage_streams} LEFT JOIN ${upsert_tracks} USING (track_id)
)
SELECT phase, stream_source, count(*) AS streams, count(*) - count(heard) AS unrated_streams,
       count(*) FILTER (NOT is_skipped AND heard > 0.5) AS engaged_streams,
       100 * avg(if(heard > 1, 1, heard)) AS avg_completion_pct
FROM rated GROUP BY ALL
