WITH counted AS (
    SELECT track_id, month_start AS played_in, count(*) AS plays
    FROM ${calendar_plays}
    WHERE track_id IS NOT NULL
    GROUP BY ALL
)
SELECT track_id, month_start, coalesce(sum(plays) FILTER (played_in = month_start), 0)::BIGINT AS streams,
       sum(plays)::BIGINT AS cumulative_streams
FROM counted JOIN ${calendar_months} ON played_in <= month_start
GROUP BY track_id, month_start
