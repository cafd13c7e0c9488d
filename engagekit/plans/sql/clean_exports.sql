-- Cleaning, activity and per-post tables over the raw views posts,
-- engagement and users (DuckDB dialect). Each report's file holds the final
-- SELECT over these named tables.
WITH
clean_posts AS (
  SELECT replace(post_id, 'P100', 'P1') AS post_id, user_id,
         upper(trim(category, ' ')) AS category,
         upper(trim(post_type, ' ')) AS post_type,
         content_length, created_at,
         upper(trim(region, ' ')) AS region
  FROM (
    SELECT DISTINCT post_id, user_id, category, post_type,
           CASE WHEN regexp_full_match(content_length, '[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*')
                THEN TRY_CAST(regexp_extract(content_length, '[+-]?[0-9]+') AS INTEGER) END
             AS content_length,
           created_at, region
    FROM posts
    WHERE post_id IS NOT NULL AND user_id IS NOT NULL AND category IS NOT NULL)
),
clean_engagement_export AS (
  SELECT engagement_id, post_id, upper(trim(engagement_type, ' ')) AS engagement_type,
         engagement_value, user_id, timestamp,
         CASE upper(trim(engagement_type, ' ')) WHEN 'LIKE' THEN 1 WHEN 'COMMENT' THEN 2
              WHEN 'SHARE' THEN 3 ELSE 0 END AS engagement_score,
         exported_at
  FROM (
    SELECT DISTINCT engagement_id, post_id, engagement_type,
           CASE WHEN regexp_full_match(engagement_value, '[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*')
                THEN TRY_CAST(regexp_extract(engagement_value, '[+-]?[0-9]+') AS INTEGER) END
             AS engagement_value,
           user_id, timestamp, exported_at
    FROM engagement
    WHERE engagement_id IS NOT NULL AND post_id IS NOT NULL AND engagement_type IS NOT NULL)
),
clean_engagement AS (
  SELECT engagement_id, post_id, engagement_type, engagement_value, user_id, timestamp,
         engagement_score
  FROM clean_engagement_export
),
clean_users AS (
  SELECT creator_user_id, username, country, account_type, followers_count, join_date
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY creator_user_id
             ORDER BY username NULLS FIRST, country NULLS FIRST, account_type NULLS FIRST,
                      followers_count NULLS FIRST, join_date NULLS FIRST) AS rn
    FROM (
      SELECT user_id AS creator_user_id, username, country, account_type,
             CASE WHEN regexp_full_match(followers_count, '[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*')
                  THEN TRY_CAST(regexp_extract(followers_count, '[+-]?[0-9]+') AS INTEGER) END
               AS followers_count,
             join_date
      FROM users
      WHERE user_id IS NOT NULL AND username IS NOT NULL))
  WHERE rn = 1
),
activity AS (
  SELECT p.post_id, p.user_id, p.category, p.post_type, p.content_length, p.created_at, p.region,
         e.engagement_id, e.engagement_type, e.engagement_value, e.timestamp, e.engagement_score,
         u.creator_user_id, u.username, u.country, u.account_type, u.followers_count, u.join_date
  FROM clean_posts p
  JOIN clean_engagement e ON p.post_id = e.post_id
  LEFT JOIN clean_users u ON p.user_id = u.creator_user_id
  WHERE e.engagement_score > 0
),
timed_activity AS (
  SELECT *,
         CASE WHEN regexp_full_match(timestamp,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(timestamp,
                     '[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]')
                THEN try_strptime(timestamp, '%d/%m/%Y %H:%M') END AS event_time
  FROM activity
),
post_summary AS (
  SELECT p.post_id, p.user_id, p.category, p.post_type, p.region,
         CAST(coalesce(s.likes, 0) AS BIGINT) AS likes,
         CAST(coalesce(s.comments, 0) AS BIGINT) AS comments,
         CAST(coalesce(s.shares, 0) AS BIGINT) AS shares,
         CAST(coalesce(s.likes + s.comments + s.shares, 0) AS BIGINT) AS events,
         CAST(coalesce(s.likes + 2 * s.comments + 3 * s.shares, 0) AS BIGINT) AS total_score
  FROM clean_posts p
  LEFT JOIN (
    SELECT post_id,
           count(*) FILTER (WHERE engagement_score = 1) AS likes,
           count(*) FILTER (WHERE engagement_score = 2) AS comments,
           count(*) FILTER (WHERE engagement_score = 3) AS shares
    FROM clean_engagement WHERE engagement_score > 0 GROUP BY post_id) s
  ON p.post_id = s.post_id
)
, timed_engagement AS (
  SELECT *,
         CASE WHEN regexp_full_match(timestamp,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(timestamp,
                     '[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]')
                THEN try_strptime(timestamp, '%d/%m/%Y %H:%M') END AS event_time
  FROM clean_engagement_export
),
timed_posts AS (
  SELECT *,
         CASE WHEN regexp_full_match(created_at,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(created_at,
                     '[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]')
                THEN try_strptime(created_at, '%d/%m/%Y %H:%M') END AS created
  FROM clean_posts
)
