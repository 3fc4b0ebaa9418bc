SELECT *, 100 * sum(streams) OVER (ORDER BY delay_days) / sum(streams) OVER () AS landed_pct
FROM (SELECT arrival_date - listen_date AS delay_days, count(*) AS streams FROM ${calendar_plays} GROUP BY ALL)
