WITH daily AS (SELECT track_id, listen_date, count(*) AS streams FROM ${calendar_plays} GROUP BY ALL)
SELECT this.*, coalesce(sum(earlier.streams), 0)::BIGINT AS prior_streams,
       28 * this.streams / nullif(prior_streams, 0) AS spike_ratio
FROM daily this
LEFT JOIN daily earlier ON earlier.track_id = this.track_id AND this.listen_date - earlier.listen_date BETWEEN 1 AND 28
WHERE this.track_id IS NOT NULL AND this.streams >= 5
  AND this.listen_date >= (SELECT min(time_key) + 28 FROM calendar_days)
GROUP BY 1, 2, 3
HAVING 28 * this.streams >= 3 * prior_streams
