SELECT region, user_id, total_score,
       CAST(rank() OVER (PARTITION BY region ORDER BY total_score DESC) AS INTEGER) AS region_rank
FROM (SELECT region, user_id, CAST(sum(engagement_score) AS BIGINT) AS total_score
      FROM activity GROUP BY region, user_id)
