SELECT CAST(date_trunc('week', event_time) AS DATE) AS week_start, region, count(*) AS events,
       CAST(sum(engagement_score) AS BIGINT) AS total_score, count(DISTINCT post_id) AS active_posts
FROM timed_activity WHERE event_time IS NOT NULL GROUP BY 1, 2
