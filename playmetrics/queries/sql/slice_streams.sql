SELECT * EXCLUDE (revenue, arrival_date)
FROM plays
WHERE listen_date BETWEEN '2025-06-01' AND '2025-08-31'
  AND user_id IN (SELECT user_id FROM listeners WHERE country IN ('US', 'BR', 'DE'))
  AND track_id IN (SELECT track_id FROM tracks WHERE main_genre IN ('Dance', 'Jazz'))
