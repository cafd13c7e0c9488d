SELECT s.user_id, u.username, s.posts, s.total_score,
       CAST(s.total_score AS DOUBLE) / s.posts AS avg_engagement_per_post
FROM (SELECT user_id, count(*) AS posts, CAST(sum(total_score) AS BIGINT) AS total_score
      FROM post_summary GROUP BY user_id) s
LEFT JOIN clean_users u ON s.user_id = u.creator_user_id
