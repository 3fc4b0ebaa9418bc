WITH firsts AS (
    SELECT user_id, count(*) AS streams, min(listen_date) FILTER (NOT is_subscriber) AS first_free,
           min(listen_date) FILTER (is_subscriber) AS first_paid
    FROM ${calendar_plays}
    GROUP BY user_id
)
SELECT country, count(*) AS signed_up, count(streams) AS played,
       count(first_free) FILTER ((first_paid <= first_free) IS NOT TRUE) AS started_free,
       count(*) FILTER (first_paid > first_free) AS converted,
       100 * converted / nullif(started_free, 0) AS conversion_pct,
       median(first_paid - first_free) FILTER (first_paid > first_free) AS median_days
FROM listeners LEFT JOIN firsts USING (user_id)
GROUP BY country
