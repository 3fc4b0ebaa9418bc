WITH ordered AS (
    SELECT month_start, count(*) AS plays, row_number() OVER by_plays AS place, sum(plays) OVER by_plays AS running,
           count(*) OVER (PARTITION BY month_start) AS n, sum(plays) OVER (PARTITION BY month_start) AS total
    FROM ${calendar_plays}
    WHERE track_id IS NOT NULL
    GROUP BY month_start, track_id
    WINDOW by_plays AS (PARTITION BY month_start ORDER BY count(*) DESC, track_id)
)
SELECT month_start, n AS played_tracks, total::BIGINT AS streams,
       100 * sum(plays) FILTER (place <= (n + 99) // 100) / total AS top_share_pct,
       min(place) FILTER (5 * running >= 4 * total) AS tracks_for_80,
       sum(running - place * plays) / (n * total) AS gini
FROM ordered
GROUP BY month_start, n, total
