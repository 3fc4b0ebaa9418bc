SELECT grain, date_trunc(grain, listen_date)::DATE AS period_start, count(*) AS streams
FROM (SELECT listen_date, unnest(['day', 'week', 'month']) AS grain FROM plays WHERE listen_date IS NOT NULL)
GROUP BY ALL
