WITH counted AS (
    SELECT month_start, release_type, count(track_id) AS streams, sum(streams) OVER (PARTITION BY month_start) AS total
    FROM (SELECT month_start, unnest(['Frontline (new)', 'Catalog']) AS release_type FROM ${calendar_months})
    LEFT JOIN (
        SELECT *, if(is_frontline, 'Frontline (new)', 'Catalog') AS release_type
        FROM ${calendar_plays} JOIN tracks USING (track_id)
    ) USING (month_start, release_type)
    GROUP BY month_start, release_type
)
SELECT this.month_start, this.release_type, this.streams, this.streams - earlier.streams AS stream_change,
       100 * stream_change / nullif(earlier.total, 0) AS contribution_pct
FROM counted this
LEFT JOIN counted earlier ON earlier.release_type = this.release_type
                         AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
