, daily AS (
  SELECT CAST(e.exported_at AT TIME ZONE 'UTC' AS DATE) AS load_day, p.user_id, sum(e.engagement_score) AS score
  FROM clean_posts p JOIN clean_engagement_export e ON p.post_id = e.post_id
  WHERE e.engagement_score > 0
  GROUP BY ALL
),
totals AS (
  SELECT *, coalesce(sum(score) OVER (PARTITION BY user_id ORDER BY load_day
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS previous_total,
         row_number() OVER (PARTITION BY user_id ORDER BY load_day) AS nth
  FROM daily
)
SELECT t.load_day, t.user_id, u.username, CASE WHEN nth = 1 THEN 'insert' ELSE 'update' END AS operation,
       CAST(previous_total AS BIGINT) AS previous_total, CAST(previous_total + score AS BIGINT) AS new_total
FROM totals t LEFT JOIN clean_users u ON t.user_id = u.creator_user_id
