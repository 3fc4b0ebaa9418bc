WITH counted AS (
    SELECT country, date_trunc('week', listen_date)::DATE AS week_start, track_id, count(*) AS streams
    FROM plays LEFT JOIN listeners USING (user_id)
    WHERE NOT is_skipped AND track_id IS NOT NULL AND listen_date IS NOT NULL
    GROUP BY ALL
),
charts AS (
    SELECT country, week_start,
           row_number() OVER (PARTITION BY country, week_start ORDER BY streams DESC, track_id) AS chart_rank,
           track_id, streams
    FROM counted
    QUALIFY chart_rank <= 10
)
SELECT this.*, earlier.chart_rank AS previous_rank
FROM charts this
LEFT JOIN charts earlier ON earlier.country IS NOT DISTINCT FROM this.country AND earlier.track_id = this.track_id
                        AND earlier.week_start = this.week_start - 7
