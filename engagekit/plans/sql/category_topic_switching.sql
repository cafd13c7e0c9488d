, ordered AS (
  SELECT p.user_id, coalesce(s.total_score, 0) AS total_score,
         p.category <> lag(p.category) OVER (PARTITION BY p.user_id ORDER BY p.created, p.post_id, p.category) AS switched
  FROM timed_posts p
  LEFT JOIN (SELECT post_id, sum(engagement_score) AS total_score FROM clean_engagement GROUP BY post_id) s
  ON p.post_id = s.post_id
  WHERE p.created IS NOT NULL
)
SELECT user_id, count(*) AS posts, count(*) FILTER (WHERE switched) AS switches,
       CASE WHEN count(*) > 1 THEN count(*) FILTER (WHERE switched) / (count(*) - 1)::DOUBLE END AS switch_share,
       CAST(sum(total_score) AS BIGINT) AS total_score, sum(total_score) / count(*)::DOUBLE AS avg_score_per_post
FROM ordered GROUP BY user_id
