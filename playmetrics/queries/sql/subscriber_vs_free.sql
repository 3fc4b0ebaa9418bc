SELECT is_subscriber, count(DISTINCT user_id) AS users, count(*) AS streams,
       round((streams / nullif(users, 0))::DECIMAL(38, 10), 1)::DOUBLE AS streams_per_user,
       round((100 * avg(is_skipped::INT))::DECIMAL(38, 10), 1)::DOUBLE AS skip_rate_pct
FROM plays
GROUP BY 1
