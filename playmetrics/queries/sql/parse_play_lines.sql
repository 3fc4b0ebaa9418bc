WITH typed AS (
    SELECT file_name, line_no,
           CASE WHEN bool_or(cell IS NOT NULL AND CASE WHEN field_no = 4 THEN as_date IS NULL
                                                       WHEN field_no = 6 THEN false
                                                       WHEN field_no >= 8 THEN as_flag IS NULL
                                                       ELSE as_integer IS NULL END) THEN 'bad_type'
                WHEN bool_or(cell IS NULL AND field_no <= 4) THEN 'missing_key'
                ELSE 'ok' END AS verdict,
           max(as_integer) FILTER (field_no = 1) AS user_id,
           max(as_integer) FILTER (field_no = 2) AS track_id,
           max(as_integer) FILTER (field_no = 3) AS platform_id,
           max(as_date) FILTER (field_no = 4) AS listen_date,
           max(as_integer) FILTER (field_no = 5) AS listen_hour,
           max(cell) FILTER (field_no = 6) AS stream_source,
           max(as_integer) FILTER (field_no = 7) AS listen_duration_sec,
           max(as_flag) FILTER (field_no = 8) AS is_skipped,
           max(as_flag) FILTER (field_no = 9) AS is_liked,
           max(as_flag) FILTER (field_no = 10) AS is_subscriber
    FROM ${line_cells}
    WHERE width = 10
    GROUP BY file_name, line_no
)
SELECT file_name, line_no, coalesce(typed.verdict, 'bad_shape') AS status, good.* EXCLUDE (file_name, line_no, verdict)
FROM play_lines
LEFT JOIN typed USING (file_name, line_no)
LEFT JOIN (FROM typed WHERE verdict = 'ok') good USING (file_name, line_no)
WHERE line_no <> 1
