WITH files AS (
    SELECT file_name, count(status) AS data_lines, count(*) FILTER (status <> 'ok') AS bad_lines,
           min(line_no) FILTER (status <> 'ok') AS first_bad_line, coalesce(sum(listen_duration_sec), 0) AS seconds
    FROM play_lines LEFT JOIN ${parse_play_lines} USING (file_name, line_no)
    GROUP BY file_name
)
SELECT file_name, if(bad_lines = 0, 'loaded', 'rejected') AS status, data_lines, bad_lines, first_bad_line,
       if(bad_lines = 0, data_lines, 0) AS stored_rows, if(bad_lines = 0, seconds, 0)::BIGINT AS listened_sec
FROM files
