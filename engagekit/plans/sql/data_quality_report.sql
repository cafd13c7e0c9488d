SELECT table_name, "check", CAST(n AS BIGINT) AS n FROM (
  SELECT 'posts' AS table_name, 'rows' AS "check", (SELECT count(*) FROM posts) AS n
  UNION ALL SELECT 'posts', 'incomplete', (SELECT count(*) FROM posts WHERE post_id IS NULL OR user_id IS NULL OR category IS NULL)
  UNION ALL SELECT 'posts', 'duplicate', (SELECT count(*) - count(DISTINCT post_id) FROM posts WHERE post_id IS NOT NULL AND user_id IS NOT NULL AND category IS NOT NULL)
  UNION ALL SELECT 'posts', 'bad_integer', (SELECT count(*) FROM posts WHERE content_length IS NOT NULL AND TRY_CAST(CASE WHEN regexp_full_match(content_length, '[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*') THEN regexp_extract(content_length, '[+-]?[0-9]+') END AS INTEGER) IS NULL)
  UNION ALL SELECT 'posts', 'bad_time', (SELECT count(*) FROM clean_posts WHERE created_at IS NOT NULL AND (CASE
        WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(created_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]') THEN try_strptime(created_at, '%d/%m/%Y %H:%M') END) IS NULL)
  UNION ALL SELECT 'posts', 'no_profile', (SELECT count(*) FROM clean_posts p WHERE NOT EXISTS (SELECT 1 FROM clean_users u WHERE u.creator_user_id = p.user_id))
  UNION ALL SELECT 'engagement', 'rows', (SELECT count(*) FROM engagement)
  UNION ALL SELECT 'engagement', 'incomplete', (SELECT count(*) FROM engagement WHERE engagement_id IS NULL OR post_id IS NULL OR engagement_type IS NULL)
  UNION ALL SELECT 'engagement', 'duplicate', (SELECT count(*) - count(DISTINCT engagement_id) FROM engagement WHERE engagement_id IS NOT NULL AND post_id IS NOT NULL AND engagement_type IS NOT NULL)
  UNION ALL SELECT 'engagement', 'bad_integer', (SELECT count(*) FROM engagement WHERE engagement_value IS NOT NULL AND TRY_CAST(CASE WHEN regexp_full_match(engagement_value, '[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*') THEN regexp_extract(engagement_value, '[+-]?[0-9]+') END AS INTEGER) IS NULL)
  UNION ALL SELECT 'engagement', 'bad_time', (SELECT count(*) FROM clean_engagement WHERE timestamp IS NOT NULL AND (CASE
        WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(timestamp, '[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]') THEN try_strptime(timestamp, '%d/%m/%Y %H:%M') END) IS NULL)
  UNION ALL SELECT 'engagement', 'unscored', (SELECT count(*) FROM clean_engagement WHERE engagement_score = 0)
  UNION ALL SELECT 'engagement', 'orphan', (SELECT count(*) FROM clean_engagement e WHERE engagement_score > 0 AND NOT EXISTS (SELECT 1 FROM clean_posts p WHERE p.post_id = e.post_id))
  UNION ALL SELECT 'users', 'rows', (SELECT count(*) FROM users)
  UNION ALL SELECT 'users', 'incomplete', (SELECT count(*) FROM users WHERE user_id IS NULL OR username IS NULL)
  UNION ALL SELECT 'users', 'duplicate', (SELECT count(*) - count(DISTINCT user_id) FROM users WHERE user_id IS NOT NULL AND username IS NOT NULL)
  UNION ALL SELECT 'users', 'bad_integer', (SELECT count(*) FROM users WHERE followers_count IS NOT NULL AND TRY_CAST(CASE WHEN regexp_full_match(followers_count, '[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*') THEN regexp_extract(followers_count, '[+-]?[0-9]+') END AS INTEGER) IS NULL)
  UNION ALL SELECT 'users', 'bad_time', (SELECT count(*) FROM clean_users WHERE join_date IS NOT NULL AND (CASE
        WHEN regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(join_date, '%Y-%m-%d')
        WHEN regexp_full_match(join_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(join_date, '%Y/%m/%d')
        WHEN regexp_full_match(join_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(join_date, '%d/%m/%Y') END) IS NULL))
