WITH counted AS (SELECT track_id, month, count(*) AS streams FROM ${calendar_plays} GROUP BY ALL),
usual AS (SELECT track_id, median(streams) AS median_streams FROM counted GROUP BY ALL)
SELECT track_id, track_title, month, streams, median_streams,
       round((streams / median_streams)::DECIMAL(38, 10), 1)::DOUBLE AS spike_ratio
FROM counted JOIN usual USING (track_id) JOIN tracks USING (track_id)
WHERE streams >= 3 * median_streams
ORDER BY spike_ratio DESC, track_id, month, track_title NULLS FIRST
LIMIT 20
