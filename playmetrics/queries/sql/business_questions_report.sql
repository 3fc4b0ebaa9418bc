WITH answers(question, result_rows, streams) AS (
    SELECT 'discovery_efficiency', count(*), sum(streams) FROM ${discovery_efficiency}
    UNION ALL SELECT 'genre_quality', count(*), sum(streams) FROM ${genre_quality}
    UNION ALL SELECT 'frontline_vs_catalog', count(*), sum(streams) FROM ${frontline_vs_catalog}
    UNION ALL SELECT 'seasonality', count(*), sum(total_streams) FROM ${seasonality}
    UNION ALL SELECT 'viral_breakouts', count(*), sum(streams) FROM ${viral_breakouts}
    UNION ALL SELECT 'circadian', count(*), sum(streams) FROM ${circadian}
    UNION ALL SELECT 'subscriber_vs_free', count(*), sum(streams) FROM ${subscriber_vs_free}
)
SELECT question, result_rows, coalesce(streams, 0)::BIGINT AS streams FROM answers
