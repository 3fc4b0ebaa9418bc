WITH share AS (SELECT 100 * avg(is_frontline::INT) AS frontline FROM plays JOIN tracks USING (track_id))
SELECT 'Frontline' AS release, coalesce(frontline, 0) AS share_pct FROM share
UNION ALL
SELECT 'Catalog', coalesce(100 - frontline, 0) FROM share
