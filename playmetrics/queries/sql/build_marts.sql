WITH failed AS (
    SELECT count(*) FILTER (test_name LIKE 'fct%') AS fact, count(*) FILTER (test_name LIKE 'mart%') AS mart
    FROM ${model_tests}
    WHERE NOT passed
)
SELECT 'stg_streams' AS model_name, 'ok' AS status, count(*) AS row_count, 0::BIGINT AS failed_tests
FROM ${stage_streams}
UNION ALL
SELECT 'stg_tracks', 'ok', count(*), 0 FROM tracks
UNION ALL
SELECT 'fct_streams', if(fact = 0, 'ok', 'failed'), (SELECT count(*) FROM ${enrich_streams}), fact FROM failed
UNION ALL
SELECT 'mart_discovery_efficiency', CASE WHEN fact > 0 THEN 'skipped' WHEN mart > 0 THEN 'failed' ELSE 'ok' END,
       if(fact = 0, (SELECT count(*) FROM ${discovery_mart}), NULL), if(fact = 0, mart, NULL)
FROM failed
