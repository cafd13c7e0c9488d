SELECT CAST(isodow(event_time) AS INTEGER) AS day_of_week, CAST(hour(event_time) AS INTEGER) AS hour_of_day,
       count(*) AS events, CAST(sum(engagement_score) AS BIGINT) AS total_score
FROM timed_activity WHERE event_time IS NOT NULL GROUP BY 1, 2
