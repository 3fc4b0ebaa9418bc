SELECT *, NULL::BIGINT AS last_update_id FROM tracks ANTI JOIN track_updates USING (track_id)
UNION ALL
SELECT track_id, track_title, artist_id, main_genre, total_duration_sec, is_frontline, update_id
FROM (SELECT DISTINCT ON (track_id) * FROM track_updates ORDER BY effective_date DESC, update_id DESC)
WHERE NOT is_deleted
