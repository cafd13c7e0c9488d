SELECT i.raw_post_id, i.repaired_id,
       CASE WHEN count(*) OVER (PARTITION BY i.repaired_id) > 1 THEN 'collision'
            WHEN i.repaired_id <> i.raw_post_id THEN 'rewritten' ELSE 'unchanged' END AS status,
       e.post_id IS NOT NULL AS has_events
FROM (SELECT DISTINCT post_id AS raw_post_id, replace(post_id, 'P100', 'P1') AS repaired_id
      FROM posts WHERE post_id IS NOT NULL AND user_id IS NOT NULL AND category IS NOT NULL) i
LEFT JOIN (SELECT DISTINCT post_id FROM clean_engagement) e ON e.post_id = i.repaired_id
