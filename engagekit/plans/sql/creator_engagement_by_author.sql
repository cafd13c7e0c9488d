SELECT user_id, username, CAST(sum(engagement_score) AS BIGINT) AS creator_total_engagement
FROM activity GROUP BY user_id, username
