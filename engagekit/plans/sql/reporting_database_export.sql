, lines AS (
  SELECT 'category_engagement_summary' AS table_name, [category, sum(engagement_score)::BIGINT::VARCHAR] AS fields
  FROM activity GROUP BY category
  UNION ALL
  SELECT 'creator_engagement_summary', [creator_user_id, username, sum(engagement_score)::BIGINT::VARCHAR]
  FROM activity GROUP BY creator_user_id, username
  UNION ALL
  SELECT 'region_engagement_summary', [region, sum(engagement_score)::BIGINT::VARCHAR]
  FROM activity GROUP BY region
)
SELECT table_name, array_to_string(list_transform(fields, lambda x: coalesce(
         replace(replace(replace(replace(replace(replace(replace(replace(x,
           '\', '\\'), chr(8), '\b'), chr(9), '\t'), chr(10), '\n'), chr(11), '\v'), chr(12), '\f'), chr(13), '\r'), chr(0), ''),
         '\N')), chr(9)) AS line
FROM lines
