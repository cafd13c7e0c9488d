SELECT category, event_day, daily_score,
       CAST(sum(daily_score) OVER (PARTITION BY category ORDER BY event_day
                                   ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d_score
FROM (
  SELECT c.category, c.event_day, CAST(coalesce(d.daily_score, 0) AS BIGINT) AS daily_score
  FROM (SELECT category, CAST(unnest(generate_series(min(CAST(event_time AS DATE)),
                                                     max(CAST(event_time AS DATE)), INTERVAL 1 DAY)) AS DATE) AS event_day
        FROM timed_activity WHERE event_time IS NOT NULL GROUP BY category) c
  LEFT JOIN (SELECT category, CAST(event_time AS DATE) AS event_day, sum(engagement_score) AS daily_score
             FROM timed_activity WHERE event_time IS NOT NULL GROUP BY 1, 2) d
  ON c.category = d.category AND c.event_day = d.event_day)
