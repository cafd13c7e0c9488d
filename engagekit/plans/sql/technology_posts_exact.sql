SELECT post_id, user_id, category, post_type, content_length, created_at, region, title
FROM posts WHERE category = 'Technology'
