SELECT CAST(row_number() OVER (ORDER BY total_score DESC, post_id, user_id) AS INTEGER) AS rank,
       post_id, user_id, category, post_type, total_score
FROM post_summary
ORDER BY total_score DESC, post_id, user_id
LIMIT 20
