SELECT count(*) AS streams,
       round((100 * avg(is_skipped::INT))::DECIMAL(38, 10), 1)::DOUBLE AS skip_rate_pct,
       round((100 * avg(is_skipped::INT) FILTER (stream_source = 'Algorithmic'))::DECIMAL(38, 10), 1)::DOUBLE
           AS algorithmic_skip_rate_pct
FROM plays
