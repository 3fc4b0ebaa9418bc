WITH hours AS (
    SELECT DISTINCT ON (user_id) user_id, listen_hour AS best_hour
    FROM plays WHERE listen_hour BETWEEN 0 AND 23
    GROUP BY user_id, listen_hour ORDER BY count(*) DESC, listen_hour
),
genres AS (
    SELECT DISTINCT ON (user_id) user_id, main_genre AS top_genre
    FROM plays JOIN tracks USING (track_id) WHERE main_genre IS NOT NULL
    GROUP BY user_id, main_genre ORDER BY count(*) DESC, main_genre
)
SELECT user_id, count(*) AS streams, count(DISTINCT track_id) AS distinct_tracks,
       count(DISTINCT listen_date) AS active_days,
       100 * avg(is_skipped::INT) AS skip_rate_pct, 100 * avg(is_liked::INT) AS like_rate_pct, best_hour, top_genre
FROM plays LEFT JOIN hours USING (user_id) LEFT JOIN genres USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY ALL
