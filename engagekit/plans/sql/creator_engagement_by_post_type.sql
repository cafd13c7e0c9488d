SELECT user_id, post_type, count(*) AS events, CAST(sum(engagement_score) AS BIGINT) AS total_score
FROM activity GROUP BY user_id, post_type
