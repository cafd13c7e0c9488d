SELECT * FROM clean_posts
