SELECT m.month, count(*) AS active_authors, count(n.user_id) AS retained_next_month,
       CAST(count(n.user_id) AS DOUBLE) / count(*) AS retention_rate
FROM (SELECT DISTINCT user_id, CAST(date_trunc('month', event_time) AS DATE) AS month
      FROM timed_activity WHERE event_time IS NOT NULL) m
LEFT JOIN (SELECT DISTINCT user_id, CAST(date_trunc('month', event_time) AS DATE) AS month
           FROM timed_activity WHERE event_time IS NOT NULL) n
  ON n.user_id = m.user_id AND n.month = m.month + INTERVAL 1 MONTH
GROUP BY m.month
