SELECT 'posts' AS table_name, count(*) AS rows_landed FROM posts
UNION ALL SELECT 'engagement', count(*) FROM engagement
UNION ALL SELECT 'users', count(*) FROM users
