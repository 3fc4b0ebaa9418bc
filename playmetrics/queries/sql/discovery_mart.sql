-- Means are rounded as decimals, so that an exact half goes up.
SELECT stream_source, count(*) AS streams,
       round((100 * avg(is_skipped::INT))::DECIMAL(38, 10), 1)::DOUBLE AS skip_rate_pct,
       round((100 * avg(is_engaged_stream::INT))::DECIMAL(38, 10), 1)::DOUBLE AS engaged_rate_pct,
       round((100 * favg(completion_ratio))::DECIMAL(38, 10), 1)::DOUBLE AS avg_completion_pct,
       round((100 * avg(is_liked::INT))::DECIMAL(38, 10), 2)::DOUBLE AS like_rate_pct
FROM ${enrich_streams}
GROUP BY ALL
