, running AS (
  SELECT post_id, event_time,
         sum(engagement_score) OVER (PARTITION BY post_id ORDER BY event_time) AS until,
         sum(engagement_score) OVER (PARTITION BY post_id) AS total_score
  FROM timed_engagement WHERE engagement_score > 0 AND event_time IS NOT NULL
),
reached AS (
  SELECT post_id, CAST(any_value(total_score) AS BIGINT) AS total_score,
         min(event_time) FILTER (WHERE until * 2 >= total_score) AS half,
         min(event_time) FILTER (WHERE until * 10 >= total_score * 9) AS ninety
  FROM running GROUP BY post_id
)
SELECT p.post_id, p.user_id, p.category, r.total_score,
       (epoch_us(r.half) - epoch_us(p.created)) / 3600000000.0 AS hours_to_half,
       (epoch_us(r.ninety) - epoch_us(p.created)) / 3600000000.0 AS hours_to_ninety
FROM timed_posts p JOIN reached r ON p.post_id = r.post_id
WHERE p.created IS NOT NULL
