SELECT CAST(year(CASE
         WHEN regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(join_date, '%Y-%m-%d')
         WHEN regexp_full_match(join_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(join_date, '%Y/%m/%d')
         WHEN regexp_full_match(join_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(join_date, '%d/%m/%Y')
       END) AS INTEGER) AS join_year,
       count(DISTINCT creator_user_id) AS creators, count(*) AS events,
       CAST(sum(engagement_score) AS BIGINT) AS total_score
FROM activity GROUP BY 1
