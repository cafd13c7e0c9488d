SELECT CASE grouping(category, region) WHEN 0 THEN 'category_region' WHEN 1 THEN 'category'
            WHEN 2 THEN 'region' ELSE 'all' END AS level,
       category, region, count(*) AS events, CAST(sum(engagement_score) AS BIGINT) AS total_score
FROM activity GROUP BY CUBE (category, region)
