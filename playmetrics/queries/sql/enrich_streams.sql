SELECT play.*,
       CASE WHEN total_duration_sec <> 0 THEN least(listen_duration_sec / total_duration_sec, 1) END AS completion_ratio,
       CASE WHEN is_skipped OR listen_duration_sec / nullif(total_duration_sec, 0) <= 0.5 THEN false
            WHEN NOT is_skipped AND total_duration_sec <> 0 THEN true END AS is_engaged_stream
FROM ${stage_streams} play LEFT JOIN tracks ON tracks.track_id = play.track_id
