SELECT 'category' AS report, category AS group_key, CAST(NULL AS VARCHAR) AS group_name,
       CAST(sum(engagement_score) AS BIGINT) AS total
FROM activity GROUP BY category
UNION ALL
SELECT 'creator', user_id, username, CAST(sum(engagement_score) AS BIGINT) FROM activity GROUP BY user_id, username
UNION ALL
SELECT 'region', region, NULL, CAST(sum(engagement_score) AS BIGINT) FROM activity GROUP BY region
