WITH artists AS (
    SELECT main_genre, artist_id, count(*) AS streams,
           count(*) FILTER (NOT is_skipped AND total_duration_sec > 0 AND listen_duration_sec > total_duration_sec / 2)
               AS engaged_streams,
           count(DISTINCT user_id) AS users
    FROM plays JOIN tracks USING (track_id)
    WHERE artist_id IS NOT NULL
    GROUP BY ALL
)
SELECT main_genre, row_number() OVER (PARTITION BY main_genre ORDER BY engaged_streams DESC, artist_id) AS artist_rank,
       artist_id, streams, engaged_streams, users
FROM artists
QUALIFY artist_rank <= 10
