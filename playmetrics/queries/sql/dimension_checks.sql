WITH checks(check_name, failures) AS (
    SELECT 'track_id_unique', count(*) FROM (SELECT 1 FROM tracks GROUP BY track_id HAVING count(*) > 1)
    UNION ALL SELECT 'user_id_unique', count(*) FROM (SELECT 1 FROM listeners GROUP BY user_id HAVING count(*) > 1)
    UNION ALL SELECT 'platform_id_unique', count(*) FROM (SELECT 1 FROM platforms GROUP BY platform_id HAVING count(*) > 1)
    UNION ALL SELECT 'time_key_unique', count(*) FROM (SELECT 1 FROM calendar_days GROUP BY time_key HAVING count(*) > 1)
    UNION ALL SELECT 'user_exists', count(user_id) FROM plays ANTI JOIN listeners USING (user_id)
    UNION ALL SELECT 'date_exists', count(listen_date) FROM plays ANTI JOIN calendar_days ON listen_date = time_key
    UNION ALL SELECT 'track_length_positive', count(*) FROM tracks WHERE (total_duration_sec > 0) IS NOT TRUE
)
SELECT check_name, failures = 0 AS passed, failures, NULL::DOUBLE AS observed FROM checks
