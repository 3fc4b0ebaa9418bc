SELECT file_name, count(*) FILTER (status = 'ok') AS stored_rows, count(*) FILTER (status <> 'ok') AS quarantined_lines,
       coalesce(sum(listen_duration_sec), 0)::BIGINT AS listened_sec
FROM ${parse_play_lines}
GROUP BY file_name
