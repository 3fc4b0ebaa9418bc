SELECT (7 - grouping(month_start, country, main_genre))::BIGINT AS slicer_mask, month_start, country, main_genre,
       count(*) AS streams, count(DISTINCT user_id) AS active_users,
       100 * avg(is_skipped::INT) AS skip_rate_pct, 100 * avg(is_liked::INT) AS like_rate_pct
FROM ${calendar_plays} LEFT JOIN tracks USING (track_id) LEFT JOIN listeners USING (user_id)
GROUP BY CUBE (month_start, country, main_genre)
HAVING count(*) > 0
