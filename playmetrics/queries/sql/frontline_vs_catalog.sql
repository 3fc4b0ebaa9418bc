WITH matched AS (FROM plays JOIN tracks USING (track_id))
SELECT if(is_frontline, 'Frontline (new)', 'Catalog') AS release_type, count(*) AS streams,
       round((100 * streams / (SELECT count(*) FROM matched))::DECIMAL(38, 10), 1)::DOUBLE AS share_pct,
       round((100 * avg(is_skipped::INT))::DECIMAL(38, 10), 1)::DOUBLE AS skip_rate_pct
FROM matched
GROUP BY 1
