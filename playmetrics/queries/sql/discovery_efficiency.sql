SELECT stream_source, count(*) AS streams,
       round((100 * avg(is_skipped::INT))::DECIMAL(38, 10), 1)::DOUBLE AS skip_rate_pct,
       round((100 * avg(is_liked::INT))::DECIMAL(38, 10), 2)::DOUBLE AS like_rate_pct
FROM plays
GROUP BY ALL
