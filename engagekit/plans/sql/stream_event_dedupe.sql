SELECT DISTINCT engagement_id, post_id, engagement_type, engagement_value, user_id, timestamp, exported_at
FROM engagement
