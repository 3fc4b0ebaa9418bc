SELECT 'skip_rate_by_source' AS chart, stream_source AS label, skip_rate_pct AS amount, is_alert AS highlighted
FROM ${skip_rate_by_source}
UNION ALL
SELECT 'monthly_volume', month::TEXT, streams, false FROM ${monthly_volume}
UNION ALL
SELECT 'track_trend', month(listen_date)::TEXT, count(*), month(listen_date) = 10
FROM plays WHERE track_id = 50 AND listen_date IS NOT NULL GROUP BY month(listen_date)
UNION ALL
SELECT 'frontline_share', release, share_pct, false FROM ${frontline_share}
