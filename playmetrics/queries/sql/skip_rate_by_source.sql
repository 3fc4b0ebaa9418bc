SELECT stream_source, 100 * count(*) FILTER (is_skipped) / nullif(count(is_skipped), 0) AS skip_rate_pct,
       (skip_rate_pct >= 25) IS TRUE AS is_alert
FROM plays
WHERE stream_source IS NOT NULL
GROUP BY 1
