WITH fact AS ${enrich_streams},
mart AS (SELECT stream_source, count(is_skipped) AS flags FROM fact GROUP BY ALL),
tests(test_name, failures) AS (
    SELECT 'fct_user_id_not_null', count(*) FROM fact WHERE user_id IS NULL
    UNION ALL SELECT 'fct_track_id_not_null', count(*) FROM fact WHERE track_id IS NULL
    UNION ALL SELECT 'fct_engaged_not_null', count(*) FROM fact WHERE is_engaged_stream IS NULL
    UNION ALL SELECT 'fct_track_relationship', count(track_id) FROM fact ANTI JOIN tracks USING (track_id)
    UNION ALL SELECT 'fct_source_accepted', count(*) FROM fact
              WHERE stream_source NOT IN ('Algorithmic', 'Editorial', 'Radio', 'Search')
    UNION ALL SELECT 'mart_source_not_null', count(*) FROM mart WHERE stream_source IS NULL
    UNION ALL SELECT 'mart_skip_rate_not_null', count(*) FROM mart WHERE flags = 0
    UNION ALL SELECT 'mart_source_unique', count(stream_source) - count(DISTINCT stream_source) FROM mart
)
SELECT test_name, failures = 0 AS passed, failures FROM tests
