-- The plain definition, pair by pair. It is for checking small inputs only.
WITH members AS (
    SELECT user_id, listen_date, track_id, count(*) OVER (PARTITION BY track_id) AS baskets
    FROM plays
    WHERE NOT is_skipped AND user_id IS NOT NULL AND track_id IS NOT NULL AND listen_date IS NOT NULL
    GROUP BY user_id, listen_date, track_id
),
pairs AS (
    SELECT a.track_id, b.track_id AS other_track_id, count(*) AS shared_baskets,
           count(*) / (a.baskets + b.baskets - count(*)) AS similarity
    FROM members a JOIN members b USING (user_id, listen_date)
    WHERE a.track_id <> b.track_id
    GROUP BY a.track_id, b.track_id, a.baskets, b.baskets
    HAVING count(*) >= 2
)
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY similarity DESC, other_track_id) AS neighbor_rank,
       other_track_id, shared_baskets, similarity
FROM pairs
QUALIFY neighbor_rank <= 10
