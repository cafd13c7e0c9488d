SELECT table_name, column_name, CAST(ordinal AS INTEGER) AS ordinal, data_type, row_count, null_count FROM (
  SELECT 'posts' AS table_name, c.column_name, c.ordinal, 'string' AS data_type,
         (SELECT count(*) FROM posts) AS row_count,
         CASE c.column_name
           WHEN 'post_id' THEN (SELECT count(*) FROM posts WHERE post_id IS NULL)
           WHEN 'user_id' THEN (SELECT count(*) FROM posts WHERE user_id IS NULL)
           WHEN 'category' THEN (SELECT count(*) FROM posts WHERE category IS NULL)
           WHEN 'post_type' THEN (SELECT count(*) FROM posts WHERE post_type IS NULL)
           WHEN 'content_length' THEN (SELECT count(*) FROM posts WHERE content_length IS NULL)
           WHEN 'created_at' THEN (SELECT count(*) FROM posts WHERE created_at IS NULL)
           WHEN 'region' THEN (SELECT count(*) FROM posts WHERE region IS NULL)
           WHEN 'title' THEN (SELECT count(*) FROM posts WHERE title IS NULL) END AS null_count
  FROM (VALUES ('post_id', 1), ('user_id', 2), ('category', 3), ('post_type', 4), ('content_length', 5),
               ('created_at', 6), ('region', 7), ('title', 8)) c(column_name, ordinal)
  UNION ALL
  SELECT 'engagement', c.column_name, c.ordinal,
         CASE WHEN c.column_name = 'exported_at' THEN 'timestamp' ELSE 'string' END,
         (SELECT count(*) FROM engagement),
         CASE c.column_name
           WHEN 'engagement_id' THEN (SELECT count(*) FROM engagement WHERE engagement_id IS NULL)
           WHEN 'post_id' THEN (SELECT count(*) FROM engagement WHERE post_id IS NULL)
           WHEN 'engagement_type' THEN (SELECT count(*) FROM engagement WHERE engagement_type IS NULL)
           WHEN 'engagement_value' THEN (SELECT count(*) FROM engagement WHERE engagement_value IS NULL)
           WHEN 'user_id' THEN (SELECT count(*) FROM engagement WHERE user_id IS NULL)
           WHEN 'timestamp' THEN (SELECT count(*) FROM engagement WHERE timestamp IS NULL)
           WHEN 'exported_at' THEN (SELECT count(*) FROM engagement WHERE exported_at IS NULL) END
  FROM (VALUES ('engagement_id', 1), ('post_id', 2), ('engagement_type', 3), ('engagement_value', 4),
               ('user_id', 5), ('timestamp', 6), ('exported_at', 7)) c(column_name, ordinal)
  UNION ALL
  SELECT 'users', c.column_name, c.ordinal, 'string', (SELECT count(*) FROM users),
         CASE c.column_name
           WHEN 'user_id' THEN (SELECT count(*) FROM users WHERE user_id IS NULL)
           WHEN 'username' THEN (SELECT count(*) FROM users WHERE username IS NULL)
           WHEN 'country' THEN (SELECT count(*) FROM users WHERE country IS NULL)
           WHEN 'account_type' THEN (SELECT count(*) FROM users WHERE account_type IS NULL)
           WHEN 'followers_count' THEN (SELECT count(*) FROM users WHERE followers_count IS NULL)
           WHEN 'join_date' THEN (SELECT count(*) FROM users WHERE join_date IS NULL) END
  FROM (VALUES ('user_id', 1), ('username', 2), ('country', 3), ('account_type', 4),
               ('followers_count', 5), ('join_date', 6)) c(column_name, ordinal))
