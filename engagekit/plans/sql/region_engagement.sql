SELECT region, CAST(sum(engagement_score) AS BIGINT) AS region_total_engagement
FROM activity GROUP BY region
