SELECT post_id, category, CAST(length(category) AS INTEGER) AS category_length FROM posts
