SELECT category, CAST(sum(engagement_score) AS BIGINT) AS total_engagement_score
FROM activity GROUP BY category
