SELECT post_id, user_id, category, region, created_at
FROM clean_posts p
WHERE NOT EXISTS (SELECT 1 FROM clean_engagement e WHERE e.engagement_score > 0 AND e.post_id = p.post_id)
