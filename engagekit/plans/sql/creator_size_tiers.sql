SELECT creator_user_id, username, followers_count,
       CASE WHEN followers_count IS NULL THEN 'UNKNOWN' WHEN followers_count < 1000 THEN 'SMALL'
            WHEN followers_count < 10000 THEN 'MEDIUM' ELSE 'LARGE' END AS creator_size
FROM activity
