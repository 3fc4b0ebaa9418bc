SELECT time_key, year(time_key) AS year, month(time_key) AS month, dayname(time_key) AS day_of_week,
       isodow(time_key) >= 6 AS is_weekend
FROM (
    SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS time_key
    FROM (SELECT DISTINCT year(listen_date) AS y FROM plays WHERE listen_date IS NOT NULL)
)
