WITH counted AS (SELECT track_id, month, count(*) AS streams FROM ${calendar_plays} GROUP BY ALL),
usual AS (SELECT track_id, sum(streams) AS total, count(*) AS months FROM counted GROUP BY ALL)
SELECT track_id, track_title, month, streams,
       round((streams * months / total)::DECIMAL(38, 10), 1)::DOUBLE AS spike_ratio
FROM counted JOIN usual USING (track_id) JOIN tracks USING (track_id)
WHERE streams * months >= 3 * total
ORDER BY spike_ratio DESC, track_id, month, track_title NULLS FIRST
LIMIT 20
