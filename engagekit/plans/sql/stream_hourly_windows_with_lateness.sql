SELECT window_start, category,
       count(*) FILTER (WHERE NOT late) AS events,
       CAST(coalesce(sum(engagement_score) FILTER (WHERE NOT late), 0) AS BIGINT) AS total_score,
       count(*) FILTER (WHERE late) AS late_events
FROM (SELECT a.category, a.engagement_score, date_trunc('hour', a.event_time) AS window_start,
             epoch_us(e.exported_at) >= epoch_us(date_trunc('hour', a.event_time)) + 49 * 3600000000 AS late
      FROM timed_activity a JOIN clean_engagement_export e ON a.engagement_id = e.engagement_id
      WHERE a.event_time IS NOT NULL)
GROUP BY window_start, category
