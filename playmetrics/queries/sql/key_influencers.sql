WITH outcomes AS (
    SELECT *, unnest(['is_skipped', 'is_liked']) AS target, unnest([is_skipped, is_liked]) AS outcome
    FROM ${described_plays}
),
totals AS (SELECT target, count(outcome) AS known, count(*) FILTER (outcome) AS all_hits FROM outcomes GROUP BY ALL),
inside AS (
    SELECT target, factor, factor_value, count(outcome) AS support, count(*) FILTER (outcome) AS hits
    FROM (
        SELECT target, outcome,
               unnest(['stream_source', 'listen_hour', 'platform_id', 'is_subscriber', 'main_genre', 'is_frontline',
                       'country']) AS factor,
               unnest([stream_source, listen_hour::TEXT, platform_id::TEXT, is_subscriber::TEXT, main_genre,
                       is_frontline::TEXT, country]) AS factor_value
        FROM outcomes
    )
    WHERE factor_value IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(lift IS NULL, NULL, rank() OVER (PARTITION BY target ORDER BY lift DESC NULLS LAST)) AS lift_rank
FROM (
    SELECT target, factor, factor_value, support, hits / support AS rate_inside,
           (all_hits - hits) / nullif(known - support, 0) AS rate_outside,
           (hits * (known - support)) / nullif(support * (all_hits - hits), 0) AS lift
    FROM inside JOIN totals USING (target)
    WHERE support >= 100
)
