WITH delivered AS (SELECT * EXCLUDE (file_name, line_no, status) FROM ${parse_play_lines} WHERE status = 'ok'),
fact AS (SELECT * EXCLUDE (revenue, arrival_date) REPLACE (nullif(stream_source, '') AS stream_source) FROM plays),
sides(listen_date, side) AS (
    SELECT listen_date, 'files' FROM delivered
    UNION ALL SELECT listen_date, 'fact' FROM fact
    UNION ALL SELECT listen_date, 'both' FROM (FROM delivered INTERSECT ALL FROM fact)
)
SELECT listen_date, count(*) FILTER (side = 'files') AS file_rows, count(*) FILTER (side = 'fact') AS fact_rows,
       count(*) FILTER (side = 'both') AS matched_rows,
       file_rows - matched_rows AS only_in_files, fact_rows - matched_rows AS only_in_fact
FROM sides
GROUP BY listen_date
HAVING file_rows > 0
