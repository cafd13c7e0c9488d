SELECT post_id, user_id, category, post_type, content_length, created_at, region, engagement_id,
       engagement_type, engagement_value, timestamp, engagement_score, creator_user_id, username,
       country, account_type, followers_count, join_date, CAST(event_time AS DATE) AS event_date
FROM timed_activity
