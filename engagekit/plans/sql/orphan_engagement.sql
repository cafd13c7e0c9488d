SELECT engagement_id, post_id, engagement_type, engagement_score
FROM clean_engagement e
WHERE engagement_score > 0 AND NOT EXISTS (SELECT 1 FROM clean_posts p WHERE p.post_id = e.post_id)
