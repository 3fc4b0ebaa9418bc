WITH days AS (
    SELECT user_id, listen_date, max(is_subscriber) AS paid, count(*) AS streams
    FROM plays
    WHERE user_id IS NOT NULL AND listen_date IS NOT NULL AND is_subscriber IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY listen_date)
              - row_number() OVER (PARTITION BY user_id, paid ORDER BY listen_date) AS run
    FROM days
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY min(listen_date)) AS spell_no, paid AS is_subscriber,
       min(listen_date) AS first_date, max(listen_date) AS last_date, sum(streams)::BIGINT AS streams
FROM runs
GROUP BY user_id, paid, run
