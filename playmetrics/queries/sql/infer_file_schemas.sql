WITH present AS (
    SELECT file_name, column_name, field_no,
           CASE count(cell) WHEN 0 THEN 'string' WHEN count(as_integer) THEN 'bigint' WHEN count(as_number) THEN 'double'
                            WHEN count(as_flag) THEN 'boolean' WHEN count(as_date) THEN 'date'
                            ELSE 'string' END AS inferred_type
    FROM ${header_columns} LEFT JOIN ${line_cells} USING (file_name, width, field_no)
    GROUP BY ALL
),
expected AS (
    SELECT file_name, unnest((SELECT list(column_name) FROM ${play_fields})) AS column_name, true AS is_expected
    FROM (SELECT DISTINCT file_name FROM play_lines)
)
SELECT file_name, column_name, field_no,
       CASE WHEN field_no IS NULL THEN 'missing' WHEN is_expected THEN 'expected' ELSE 'extra' END AS status, inferred_type
FROM present FULL JOIN expected USING (file_name, column_name)
