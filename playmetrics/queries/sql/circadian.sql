SELECT listen_hour, count(*) AS streams,
       round((100 * avg(is_skipped::INT))::DECIMAL(38, 10), 1)::DOUBLE AS skip_rate_pct
FROM plays
GROUP BY ALL
