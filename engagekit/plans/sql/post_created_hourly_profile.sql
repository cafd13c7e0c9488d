SELECT CAST(isodow(t) AS INTEGER) AS day_of_week, CAST(hour(t) AS INTEGER) AS hour_of_day,
       count(*) AS posts
FROM (SELECT CASE
        WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
          THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(created_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]')
          THEN try_strptime(created_at, '%d/%m/%Y %H:%M') END AS t
      FROM clean_posts)
WHERE t IS NOT NULL GROUP BY 1, 2
