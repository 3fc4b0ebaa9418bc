-- The plays of delivered files, read by the names in their headers.
SELECT file_name, line_no,
       max(as_whole) FILTER (column_name = 'user_id') AS user_id,
       max(as_whole) FILTER (column_name = 'track_id') AS track_id,
       max(as_whole) FILTER (column_name = 'platform_id') AS platform_id,
       max(as_date) FILTER (column_name = 'listen_date') AS listen_date,
       max(as_whole) FILTER (column_name = 'listen_hour') AS listen_hour,
       max(cell) FILTER (column_name = 'stream_source') AS stream_source,
       max(as_whole) FILTER (column_name = 'listen_duration_sec') AS listen_duration_sec,
       max(as_flag) FILTER (column_name = 'is_skipped') AS is_skipped,
       max(as_flag) FILTER (column_name = 'is_liked') AS is_liked,
       max(as_flag) FILTER (column_name = 'is_subscriber') AS is_subscriber
FROM ${line_cells} JOIN ${header_columns} USING (file_name, width, field_no)
GROUP BY file_name, line_no
