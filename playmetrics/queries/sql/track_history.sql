SELECT *, NULL::BIGINT AS update_id, NULL::DATE AS valid_from,
       (SELECT min(effective_date) - 1 FROM track_updates u WHERE u.track_id = tracks.track_id) AS valid_to
FROM tracks
UNION ALL
SELECT track_id, track_title, artist_id, main_genre, total_duration_sec, is_frontline, update_id, effective_date,
       (SELECT min(u.effective_date) - 1 FROM track_updates u
        WHERE u.track_id = this.track_id AND u.effective_date > this.effective_date)
FROM (SELECT DISTINCT ON (track_id, effective_date) * FROM track_updates ORDER BY update_id DESC) this
WHERE NOT is_deleted
