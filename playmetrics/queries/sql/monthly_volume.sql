SELECT month(listen_date) AS month, count(*) AS streams FROM plays WHERE listen_date IS NOT NULL GROUP BY ALL
