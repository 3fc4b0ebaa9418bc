-- Every delivered line with its unquoted fields, which are null if it is not valid CSV.
SELECT *,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
           regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1),
           lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
       ) END AS fields
FROM play_lines
