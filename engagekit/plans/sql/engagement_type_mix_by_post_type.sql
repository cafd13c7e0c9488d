SELECT post_type,
       count(*) FILTER (WHERE engagement_type = 'LIKE') AS likes,
       count(*) FILTER (WHERE engagement_type = 'COMMENT') AS comments,
       count(*) FILTER (WHERE engagement_type = 'SHARE') AS shares,
       count(*) AS events,
       CAST(count(*) FILTER (WHERE engagement_type = 'LIKE') AS DOUBLE) / count(*) AS like_ratio,
       CAST(sum(engagement_score) AS BIGINT) AS total_score
FROM activity GROUP BY post_type
