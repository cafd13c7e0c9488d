SELECT CAST(event_time AS DATE) AS event_day, category, count(*) AS events,
       count(*) FILTER (WHERE engagement_type = 'LIKE') AS likes,
       count(*) FILTER (WHERE engagement_type = 'COMMENT') AS comments,
       count(*) FILTER (WHERE engagement_type = 'SHARE') AS shares,
       CAST(sum(engagement_score) AS BIGINT) AS total_score
FROM timed_activity WHERE event_time IS NOT NULL GROUP BY 1, 2
