SELECT key_column, rank, key_value, rows, CAST(rows AS DOUBLE) / total AS share FROM (
  SELECT key_column, key_value, rows, sum(rows) OVER (PARTITION BY key_column) AS total,
         CAST(row_number() OVER (PARTITION BY key_column ORDER BY rows DESC, key_value) AS INTEGER) AS rank
  FROM (SELECT 'post_id' AS key_column, post_id AS key_value, count(*) AS rows FROM activity GROUP BY post_id
        UNION ALL SELECT 'user_id', user_id, count(*) FROM activity GROUP BY user_id
        UNION ALL SELECT 'category', category, count(*) FROM activity GROUP BY category))
WHERE rank <= 10
