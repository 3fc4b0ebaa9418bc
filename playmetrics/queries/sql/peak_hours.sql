WITH hours AS (
    SELECT grain, if(grain = 'country', country, NULL) AS country, listen_hour, count(*) AS streams
    FROM (SELECT *, unnest(['total', 'country']) AS grain FROM plays LEFT JOIN listeners USING (user_id))
    WHERE listen_hour BETWEEN 0 AND 23
    GROUP BY 1, 2, 3
)
SELECT grain, country, row_number() OVER (PARTITION BY grain, country ORDER BY streams DESC, listen_hour) AS peak_rank,
       listen_hour, streams, 100 * streams / sum(streams) OVER (PARTITION BY grain, country) AS share_pct
FROM hours
QUALIFY peak_rank <= 3
