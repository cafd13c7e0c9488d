SELECT post_type, count(*) AS posts, CAST(sum(total_score) AS BIGINT) AS total_score,
       CAST(sum(total_score) AS DOUBLE) / count(*) AS avg_score_per_post
FROM post_summary GROUP BY post_type
