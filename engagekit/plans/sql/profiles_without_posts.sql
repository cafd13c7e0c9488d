SELECT creator_user_id, username
FROM clean_users u
WHERE NOT EXISTS (SELECT 1 FROM clean_posts p WHERE p.user_id = u.creator_user_id)
