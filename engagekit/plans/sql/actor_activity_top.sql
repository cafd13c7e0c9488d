SELECT CAST(row_number() OVER (ORDER BY events DESC, actor_id) AS INTEGER) AS rank,
       actor_id, events, total_score, distinct_posts
FROM (SELECT user_id AS actor_id, count(*) AS events, CAST(sum(engagement_score) AS BIGINT) AS total_score,
             count(DISTINCT post_id) AS distinct_posts
      FROM clean_engagement WHERE engagement_score > 0 AND user_id IS NOT NULL GROUP BY user_id)
ORDER BY events DESC, actor_id
LIMIT 100
