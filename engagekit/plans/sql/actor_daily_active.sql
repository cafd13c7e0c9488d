SELECT event_day, count(*) AS events, count(DISTINCT user_id) AS active_actors
FROM (SELECT user_id, CAST(CASE
        WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
          THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(timestamp, '[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]')
          THEN try_strptime(timestamp, '%d/%m/%Y %H:%M') END AS DATE) AS event_day
      FROM clean_engagement WHERE engagement_score > 0)
WHERE event_day IS NOT NULL GROUP BY event_day
