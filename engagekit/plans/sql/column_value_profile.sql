SELECT table_name, column_name, CAST(non_null AS BIGINT) AS non_null,
       CAST(distinct_values AS BIGINT) AS distinct_values, CAST(blank AS BIGINT) AS blank,
       CAST(min_length AS INTEGER) AS min_length, CAST(max_length AS INTEGER) AS max_length
FROM (
  SELECT 'posts' AS table_name, column_name, count(value) AS non_null,
         count(DISTINCT value) AS distinct_values,
         count(*) FILTER (WHERE trim(value, ' ') = '') AS blank,
         min(length(value)) AS min_length, max(length(value)) AS max_length
  FROM (UNPIVOT posts ON COLUMNS(*) INTO NAME column_name VALUE value) GROUP BY column_name
  UNION ALL
  SELECT 'engagement', column_name, count(value), count(DISTINCT value),
         CASE WHEN column_name = 'exported_at' THEN 0 ELSE count(*) FILTER (WHERE trim(value, ' ') = '') END,
         CASE WHEN column_name <> 'exported_at' THEN min(length(value)) END,
         CASE WHEN column_name <> 'exported_at' THEN max(length(value)) END
  FROM (UNPIVOT (SELECT * REPLACE (CAST(epoch_us(exported_at) AS VARCHAR) AS exported_at) FROM engagement)
        ON COLUMNS(*) INTO NAME column_name VALUE value) GROUP BY column_name
  UNION ALL
  SELECT 'users', column_name, count(value), count(DISTINCT value),
         count(*) FILTER (WHERE trim(value, ' ') = ''), min(length(value)), max(length(value))
  FROM (UNPIVOT users ON COLUMNS(*) INTO NAME column_name VALUE value) GROUP BY column_name)
