WITH started AS (
    SELECT *, min(listen_date) OVER (PARTITION BY user_id) + 28 AS start FROM ${calendar_plays} WHERE user_id IS NOT NULL
), users AS (
    SELECT start, max(listen_date) AS last_day, (SELECT max(time_key) - 60 FROM calendar_days) AS cutoff,
           avg(is_skipped::INT) FILTER (listen_date < start) >= 0.25 AS high_skip
    FROM started GROUP BY user_id, start
), steps AS (
    SELECT high_skip, least(last_day, cutoff) - start AS lifetime_days, count(*) AS users,
           count(*) FILTER (last_day <= cutoff) AS left_users
    FROM users WHERE start <= last_day AND start <= cutoff GROUP BY ALL
), risks AS (
    SELECT *, sum(users) OVER (PARTITION BY high_skip ORDER BY lifetime_days DESC)::BIGINT AS at_risk FROM steps
)
SELECT high_skip, lifetime_days, at_risk, left_users,
       product(1 - left_users / at_risk) OVER (PARTITION BY high_skip ORDER BY lifetime_days) AS survival
FROM risks
