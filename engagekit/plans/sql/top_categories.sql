SELECT category, CAST(sum(engagement_score) AS BIGINT) AS total_engagement_score,
       count(DISTINCT post_id) AS total_posts
FROM activity GROUP BY category
ORDER BY total_engagement_score DESC, category ASC
