SELECT category,
       count(*) FILTER (WHERE engagement_type = 'LIKE') AS likes,
       count(*) FILTER (WHERE engagement_type = 'COMMENT') AS comments,
       count(*) FILTER (WHERE engagement_type = 'SHARE') AS shares,
       count(*) AS total_events
FROM activity GROUP BY category
