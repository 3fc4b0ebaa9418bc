-- The distinct names in each valid header, at their first position.
SELECT file_name, width, coalesce(name, '') AS column_name, min(field_no) AS field_no
FROM (
    SELECT file_name, len(fields) AS width, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS name
    FROM ${line_fields}
    WHERE line_no = 1
)
GROUP BY ALL
