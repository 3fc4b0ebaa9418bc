SELECT track_id, track_title, artist_id, main_genre, total_duration_sec, is_frontline FROM tracks
