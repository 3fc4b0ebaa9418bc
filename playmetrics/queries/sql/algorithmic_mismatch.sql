WITH sides AS (
    SELECT track_id, count(*) FILTER (stream_source = 'Algorithmic') AS a, count(*) - a AS b,
           avg(is_skipped::INT) FILTER (stream_source = 'Algorithmic') AS share_a,
           avg(is_skipped::INT) FILTER (stream_source <> 'Algorithmic') AS share_b, avg(is_skipped::INT) AS p
    FROM plays
    WHERE track_id IS NOT NULL AND is_skipped IS NOT NULL
      AND stream_source IN ('Algorithmic', 'Editorial', 'Radio', 'Search')
    GROUP BY track_id
)
SELECT track_id, a AS algorithmic_streams, b AS other_streams,
       100 * share_a AS algorithmic_skip_pct, 100 * share_b AS other_skip_pct,
       if(p IN (0, 1), NULL, (share_a - share_b) / sqrt(p * (1 - p) * (1 / a + 1 / b))) AS z_score
FROM sides
WHERE a >= 20 AND b >= 20
