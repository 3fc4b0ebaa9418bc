SELECT track_id, count(*) AS streams, count(DISTINCT user_id) AS users,
       100 * avg(is_skipped::INT) AS skip_rate_pct, 100 * avg(is_liked::INT) AS like_rate_pct,
       rank() OVER (ORDER BY count(*) DESC) AS volume_rank,
       (10 * volume_rank <= count(*) OVER () AND skip_rate_pct >= 25) IS TRUE AS high_volume_high_skip
FROM plays
WHERE track_id IS NOT NULL
GROUP BY track_id
