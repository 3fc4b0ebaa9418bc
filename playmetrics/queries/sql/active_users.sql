WITH active AS (FROM ${calendar_plays} WHERE user_id IS NOT NULL)
SELECT 'month_platform' AS grain, month_start, platform_id, count(DISTINCT user_id) AS active_users FROM active GROUP BY 2, 3
UNION ALL SELECT 'month', month_start, NULL, count(DISTINCT user_id) FROM active GROUP BY 2
UNION ALL SELECT 'platform', NULL, platform_id, count(DISTINCT user_id) FROM active GROUP BY 3
UNION ALL SELECT 'total', NULL, NULL, count(DISTINCT user_id) FROM active HAVING count(*) > 0
