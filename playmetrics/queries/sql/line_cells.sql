-- Every field of the data lines, read as each type that it can be.
SELECT *,
       if(regexp_full_match(cell, '-?[0-9]+'), try_cast(cell AS BIGINT), NULL) AS as_integer,
       if(regexp_full_match(cell, '-?[0-9]+(\.0)?'), try_cast(split_part(cell, '.', 1) AS BIGINT), NULL) AS as_whole,
       if(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?'), cell, NULL) AS as_number,
       if(regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND cell > '0001', try_cast(cell AS DATE), NULL) AS as_date,
       CASE lower(cell) WHEN 'true' THEN true WHEN 'false' THEN false END AS as_flag
FROM (
    SELECT file_name, line_no, len(fields) AS width, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS cell
    FROM ${line_fields}
    WHERE line_no <> 1
)
