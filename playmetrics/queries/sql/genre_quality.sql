SELECT main_genre, count(*) AS streams,
       round((100 * avg(is_skipped::INT))::DECIMAL(38, 10), 1)::DOUBLE AS skip_rate_pct,
       round((100 * favg(listen_duration_sec / nullif(total_duration_sec, 0)))::DECIMAL(38, 10), 1)::DOUBLE
           AS avg_completion_pct
FROM plays JOIN tracks USING (track_id)
GROUP BY ALL
