SELECT main_genre, service_name, stream_source, count(*) AS streams, 100 * streams / sum(streams) OVER () AS share_pct,
       100 * avg(is_skipped::INT) AS skip_rate_pct, 100 * avg(is_liked::INT) AS like_rate_pct
FROM plays LEFT JOIN tracks USING (track_id) LEFT JOIN platforms USING (platform_id)
GROUP BY 1, 2, 3
