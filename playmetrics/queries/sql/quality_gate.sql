WITH counted AS (
    SELECT count(*) FILTER (bad_user) AS not_null_user_id,
           count(*) - count(track_id) AS not_null_track_id,
           count(*) - count(platform_id) AS not_null_platform_id,
           count(*) FILTER (bad_date) AS not_null_listen_date,
           count(*) FILTER (bad_track) AS track_exists,
           count(*) FILTER (bad_platform) AS platform_exists,
           count(*) FILTER (bad_hour) AS hour_range,
           count(*) FILTER (bad_duration) AS duration_non_negative,
           count(*) FILTER (bad_source) AS source_known,
           (SELECT count(*) FROM ${play_fields} ANTI JOIN (DESCRIBE plays) USING (column_name)) AS columns_present
    FROM ${judged_plays}
),
by_source AS (SELECT stream_source, avg(is_skipped::INT) AS share FROM plays GROUP BY ALL)
SELECT check_name, failures = 0 AS passed, failures, NULL::DOUBLE AS observed
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME check_name VALUE failures)
UNION ALL
SELECT 'non_empty', count(*) > 0, NULL, count(*) FROM plays
UNION ALL
SELECT 'skip_rate_plausible', (avg(is_skipped::INT) BETWEEN 0.15 AND 0.45) IS TRUE, NULL, avg(is_skipped::INT) FROM plays
UNION ALL
SELECT 'algorithmic_above_editorial', (a.share > e.share) IS TRUE, NULL, a.share - e.share
FROM by_source a JOIN by_source e ON a.stream_source = 'Algorithmic' AND e.stream_source = 'Editorial'
