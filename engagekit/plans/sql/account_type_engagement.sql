SELECT upper(trim(account_type, ' ')) AS account_type, count(*) AS events,
       CAST(sum(engagement_score) AS BIGINT) AS total_score,
       count(DISTINCT creator_user_id) AS creators
FROM activity GROUP BY 1
