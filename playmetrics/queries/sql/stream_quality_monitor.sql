SELECT arrival_date, count(*) AS streams,
       count(*) FILTER (bad_user OR bad_date OR track_id IS NULL OR platform_id IS NULL) AS null_keys,
       count(*) FILTER (bad_track OR bad_platform) AS orphans,
       count(*) FILTER (bad_hour OR bad_duration OR bad_source) AS bad_values,
       avg(is_skipped::INT) AS skip_share,
       (null_keys + orphans + bad_values = 0 AND skip_share BETWEEN 0.15 AND 0.45) IS TRUE AS passed
FROM ${judged_plays}
GROUP BY arrival_date
