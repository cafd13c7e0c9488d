SELECT table_name, column_name, raw_non_null, parsed, raw_non_null - parsed AS unparsed FROM (
  SELECT 'posts' AS table_name, 'content_length' AS column_name, count(content_length) AS raw_non_null,
         count(*) FILTER (WHERE TRY_CAST(CASE WHEN regexp_full_match(content_length, '[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*')
                          THEN regexp_extract(content_length, '[+-]?[0-9]+') END AS INTEGER) IS NOT NULL) AS parsed
  FROM posts
  UNION ALL
  SELECT 'engagement', 'engagement_value', count(engagement_value),
         count(*) FILTER (WHERE TRY_CAST(CASE WHEN regexp_full_match(engagement_value, '[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*')
                          THEN regexp_extract(engagement_value, '[+-]?[0-9]+') END AS INTEGER) IS NOT NULL)
  FROM engagement
  UNION ALL
  SELECT 'users', 'followers_count', count(followers_count),
         count(*) FILTER (WHERE TRY_CAST(CASE WHEN regexp_full_match(followers_count, '[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*')
                          THEN regexp_extract(followers_count, '[+-]?[0-9]+') END AS INTEGER) IS NOT NULL)
  FROM users)
