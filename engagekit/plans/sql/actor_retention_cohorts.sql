, active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week
  FROM timed_engagement
  WHERE engagement_score > 0 AND user_id IS NOT NULL AND event_time IS NOT NULL
),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT c.cohort_week, CAST((a.week - c.cohort_week) / 7 AS INTEGER) AS weeks_later, s.cohort_size,
       count(*) AS active_actors, count(*) / s.cohort_size::DOUBLE AS retention
FROM active a JOIN cohorts c ON a.user_id = c.user_id JOIN sizes s ON s.cohort_week = c.cohort_week
GROUP BY c.cohort_week, a.week, s.cohort_size
