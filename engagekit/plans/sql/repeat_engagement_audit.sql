SELECT post_id, user_id AS actor_id, engagement_type, count(*) AS events,
       CAST((count(*) - 1) * any_value(engagement_score) AS BIGINT) AS extra_score,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM timed_engagement
WHERE engagement_score > 0 AND user_id IS NOT NULL
GROUP BY post_id, user_id, engagement_type
HAVING count(*) > 1
