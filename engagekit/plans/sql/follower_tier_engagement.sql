SELECT creator_size, count(*) AS events, CAST(sum(engagement_score) AS BIGINT) AS total_score,
       count(DISTINCT creator_user_id) AS creators
FROM (SELECT *, CASE WHEN followers_count IS NULL THEN 'UNKNOWN' WHEN followers_count < 1000 THEN 'SMALL'
                     WHEN followers_count < 10000 THEN 'MEDIUM' ELSE 'LARGE' END AS creator_size
      FROM activity)
GROUP BY creator_size
