SELECT *, 100 * shared_users / nullif(users_a + users_b - shared_users, 0) AS overlap_pct
FROM (
    SELECT a.platform_id AS platform_a, b.platform_id AS platform_b,
           (SELECT count(DISTINCT user_id) FROM plays WHERE platform_id = a.platform_id) AS users_a,
           (SELECT count(DISTINCT user_id) FROM plays WHERE platform_id = b.platform_id) AS users_b,
           (SELECT count(user_id) FROM (SELECT user_id FROM plays WHERE platform_id = a.platform_id
                                        INTERSECT
                                        SELECT user_id FROM plays WHERE platform_id = b.platform_id)) AS shared_users
    FROM platforms a JOIN platforms b ON a.platform_id < b.platform_id
)
