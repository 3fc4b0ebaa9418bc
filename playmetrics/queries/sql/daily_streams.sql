SELECT time_key, month, is_weekend, count(listen_date) AS streams
FROM calendar_days LEFT JOIN plays ON listen_date = time_key
GROUP BY ALL
