WITH described AS ${described_plays},
nodes AS (
    SELECT 0::BIGINT AS depth, NULL::TEXT AS stream_source, NULL::TEXT AS main_genre, NULL::TEXT AS country,
           count(*) AS streams, []::TEXT[] AS parent
    FROM described HAVING count(*) > 0
    UNION ALL SELECT 1, stream_source, NULL, NULL, count(*), [] FROM described GROUP BY 2
    UNION ALL SELECT 2, stream_source, main_genre, NULL, count(*), [stream_source] FROM described GROUP BY 2, 3
    UNION ALL SELECT 3, stream_source, main_genre, country, count(*), [stream_source, main_genre]
              FROM described GROUP BY 2, 3, 4
)
SELECT * EXCLUDE (parent),
       if(depth = 0, NULL, 100 * streams / sum(streams) OVER (PARTITION BY depth, parent)) AS parent_share_pct,
       rank() OVER (PARTITION BY depth, parent ORDER BY streams DESC) AS sibling_rank
FROM nodes
