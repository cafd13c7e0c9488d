SELECT source, record_key, reason, CAST(n AS BIGINT) AS n FROM (
  SELECT 'posts' AS source, post_id AS record_key, 'missing_required' AS reason, count(*) AS n
  FROM posts WHERE post_id IS NULL OR user_id IS NULL OR category IS NULL GROUP BY post_id
  UNION ALL
  SELECT 'posts', post_id, 'duplicate', count(*) - 1 FROM posts
  WHERE post_id IS NOT NULL AND user_id IS NOT NULL AND category IS NOT NULL GROUP BY post_id HAVING count(*) > 1
  UNION ALL
  SELECT 'users', user_id, 'missing_required', count(*) FROM users
  WHERE user_id IS NULL OR username IS NULL GROUP BY user_id
  UNION ALL
  SELECT 'users', user_id, 'duplicate', count(*) - 1 FROM users
  WHERE user_id IS NOT NULL AND username IS NOT NULL GROUP BY user_id HAVING count(*) > 1
  UNION ALL
  SELECT 'engagement', engagement_id, 'missing_required', count(*) FROM engagement
  WHERE engagement_id IS NULL OR post_id IS NULL OR engagement_type IS NULL GROUP BY engagement_id
  UNION ALL
  SELECT 'engagement', engagement_id, 'duplicate', count(*) - 1 FROM engagement
  WHERE engagement_id IS NOT NULL AND post_id IS NOT NULL AND engagement_type IS NOT NULL
  GROUP BY engagement_id HAVING count(*) > 1
  UNION ALL
  SELECT 'engagement', engagement_id, 'unscored_type', 1 FROM clean_engagement WHERE engagement_score = 0
  UNION ALL
  SELECT 'engagement', engagement_id, 'orphan_post', 1 FROM clean_engagement e
  WHERE engagement_score > 0 AND NOT EXISTS (SELECT 1 FROM clean_posts p WHERE p.post_id = e.post_id))
