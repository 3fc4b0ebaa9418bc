WITH cells AS (
    SELECT 'plays' AS table_name, * FROM (SELECT COLUMNS(* EXCLUDE (revenue, arrival_date))::TEXT FROM plays)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'tracks', * FROM (SELECT COLUMNS(*)::TEXT FROM tracks)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'platforms', * FROM (SELECT COLUMNS(*)::TEXT FROM platforms)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'calendar_days', * FROM (SELECT COLUMNS(*)::TEXT FROM calendar_days)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
exported AS (
    SELECT 'plays' AS table_name, * FROM (DESCRIBE SELECT * EXCLUDE (revenue, arrival_date) FROM plays)
    UNION ALL SELECT 'tracks', * FROM (DESCRIBE tracks)
    UNION ALL SELECT 'platforms', * FROM (DESCRIBE platforms)
    UNION ALL SELECT 'calendar_days', * FROM (DESCRIBE calendar_days)
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
       row_count - count(nullif(cell, '')) AS null_count, count(DISTINCT nullif(cell, '')) AS distinct_values,
       if(column_type = 'VARCHAR', coalesce(sum(length(cell)), 0)::BIGINT, NULL) AS text_chars
FROM exported LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
