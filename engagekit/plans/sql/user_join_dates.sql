SELECT creator_user_id, join_date, CAST(CASE
         WHEN regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(join_date, '%Y-%m-%d')
         WHEN regexp_full_match(join_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(join_date, '%Y/%m/%d')
         WHEN regexp_full_match(join_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(join_date, '%d/%m/%Y')
       END AS DATE) AS join_day
FROM clean_users
