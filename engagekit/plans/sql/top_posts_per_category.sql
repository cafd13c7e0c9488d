SELECT category, rank, post_id, user_id, total_score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY total_score DESC, post_id, user_id)
                 AS INTEGER) AS rank
  FROM post_summary)
WHERE rank <= 3
