SELECT p.post_id, p.user_id, p.category, f.first_event_time,
       (epoch_us(f.first_event_time) - epoch_us(p.created)) / 60000000.0 AS minutes_to_first
FROM (SELECT post_id, user_id, category, CASE
        WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
          THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(created_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]')
          THEN try_strptime(created_at, '%d/%m/%Y %H:%M') END AS created
      FROM clean_posts) p
JOIN (SELECT post_id, min(t) AS first_event_time FROM (
        SELECT post_id, CASE
          WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')
          WHEN regexp_full_match(timestamp, '[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]')
            THEN try_strptime(timestamp, '%d/%m/%Y %H:%M') END AS t
        FROM clean_engagement WHERE engagement_score > 0)
      WHERE t IS NOT NULL GROUP BY post_id) f
ON p.post_id = f.post_id
WHERE p.created IS NOT NULL
