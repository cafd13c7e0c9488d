SELECT CAST(row_number() OVER (ORDER BY creator_total_engagement DESC, user_id) AS INTEGER) AS rank,
       user_id, username, creator_total_engagement, followers_count,
       CASE WHEN followers_count IS NULL THEN 'UNKNOWN' WHEN followers_count < 1000 THEN 'SMALL'
            WHEN followers_count < 10000 THEN 'MEDIUM' ELSE 'LARGE' END AS creator_size
FROM (SELECT user_id, username, followers_count,
             CAST(sum(engagement_score) AS BIGINT) AS creator_total_engagement
      FROM activity GROUP BY user_id, username, followers_count)
ORDER BY creator_total_engagement DESC, user_id
LIMIT 100
