SELECT category, rank, post_id, user_id, total_score, events FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY total_score ASC, post_id, user_id)
                 AS INTEGER) AS rank
  FROM post_summary WHERE total_score > 0)
WHERE rank <= 10
