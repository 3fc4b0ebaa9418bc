-- Each play with its listener, once per catalog row of its track.
SELECT * FROM plays LEFT JOIN tracks USING (track_id) LEFT JOIN listeners USING (user_id)
