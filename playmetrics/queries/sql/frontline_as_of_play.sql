WITH changes AS (SELECT DISTINCT ON (track_id, effective_date) * FROM track_updates ORDER BY update_id DESC),
original AS (SELECT track_id, max(is_frontline) AS is_frontline FROM tracks GROUP BY ALL)
SELECT month_start,
       CASE WHEN changes.is_deleted THEN 'Unlisted'
            WHEN changes.update_id IS NOT NULL THEN if(changes.is_frontline, 'Frontline (new)', 'Catalog')
            WHEN original.track_id IS NULL THEN 'Unlisted'
            ELSE if(original.is_frontline, 'Frontline (new)', 'Catalog') END AS release_type,
       count(*) AS streams, 100 * streams / sum(streams) OVER (PARTITION BY month_start) AS share_pct
FROM ${calendar_plays} play
ASOF LEFT JOIN changes ON changes.track_id = play.track_id AND play.listen_date >= changes.effective_date
LEFT JOIN original ON original.track_id = play.track_id
GROUP BY 1, 2
