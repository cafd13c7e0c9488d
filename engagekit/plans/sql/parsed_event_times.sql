SELECT engagement_id, timestamp, event_time,
       CASE WHEN event_time IS NULL THEN NULL WHEN timestamp LIKE '____-%' THEN 'iso' ELSE 'day_first' END
         AS event_format
FROM (SELECT engagement_id, timestamp, CASE
        WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
          THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(timestamp, '[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]')
          THEN try_strptime(timestamp, '%d/%m/%Y %H:%M') END AS event_time
      FROM clean_engagement)
