SELECT user_id, month, events, total_score,
       total_score - CASE WHEN lag(month) OVER w = month - INTERVAL 1 MONTH
                          THEN lag(total_score) OVER w ELSE 0 END AS change_from_previous
FROM (SELECT user_id, CAST(date_trunc('month', event_time) AS DATE) AS month, count(*) AS events,
             CAST(sum(engagement_score) AS BIGINT) AS total_score
      FROM timed_activity WHERE event_time IS NOT NULL GROUP BY 1, 2)
WINDOW w AS (PARTITION BY user_id ORDER BY month)
