SELECT category, count(*) AS events, count(*) FILTER (WHERE lag_us > 172800000000) AS late_events,
       CAST(coalesce(sum(engagement_score) FILTER (WHERE lag_us > 172800000000), 0) AS BIGINT) AS late_score,
       CAST(count(*) FILTER (WHERE lag_us > 172800000000) AS DOUBLE) / count(*) AS late_share
FROM (SELECT a.category, a.engagement_score,
             epoch_us(e.exported_at) - epoch_us(a.event_time) AS lag_us
      FROM timed_activity a JOIN clean_engagement_export e ON a.engagement_id = e.engagement_id
      WHERE a.event_time IS NOT NULL)
GROUP BY category
